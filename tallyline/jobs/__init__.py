"""Batch jobs that persist results. Each validates its inputs and can be rerun after a failure."""
