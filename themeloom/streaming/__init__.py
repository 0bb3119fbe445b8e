"""Structured Streaming jobs that incrementally update corpora, counts and models."""
