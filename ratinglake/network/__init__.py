"""Graph analytics on the friend network."""
