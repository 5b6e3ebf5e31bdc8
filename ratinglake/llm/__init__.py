"""Operators that turn crawled pages, documents and chat logs into training data for language models."""
