"""Readers and writers: source files, topics, stored tables, snapshots and the warehouse."""
