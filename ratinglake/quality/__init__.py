"""Data quality audits for source files, topics and decoded records."""
