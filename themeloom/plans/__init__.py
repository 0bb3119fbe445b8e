"""Batch jobs that chain operators from an input to persisted outputs."""
