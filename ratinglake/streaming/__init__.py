"""Structured Streaming jobs: topic consumers and streaming reports."""
