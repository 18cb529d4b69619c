"""Streaming jobs that keep a stored table current as files arrive.

Rows may come any number of days late and still have to count, so no job uses a watermark.
Instead of a state store that could then never shrink, each job keeps its memory in partitioned
tables and reads back only the partitions that a batch touches.
"""
