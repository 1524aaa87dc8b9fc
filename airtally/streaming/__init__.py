"""Structured Streaming jobs that incrementally update stored tables.

Snapshots can arrive days late and must not be dropped, so no job sets a watermark. Spark's state
store is used only for state that stays small. State that grows with the number of observations is
kept in stored tables, and each micro-batch reads and writes only the part it affects.
"""
