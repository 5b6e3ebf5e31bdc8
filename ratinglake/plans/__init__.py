"""Runnable jobs that move data between the stages of the lake."""
