"""Streaming jobs that incrementally update stored tables from file feeds.

No job uses a watermark, because late rows must never be dropped. State grows with the data, so it
is kept in the tables the jobs maintain. Only the weekly rates are small enough for Spark's state
store.
"""
