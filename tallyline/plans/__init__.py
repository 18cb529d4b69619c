"""Execution plan utilities for truncating lineage and controlling parallelism."""
