"""tidemark: change-data-capture on Spark.

Validate and load keyed event tables, turn table snapshots and new rows into
keyed change feeds, route, encode and publish those feeds, and replay them
into current or point-in-time tables, in batch or with Structured Streaming,
using built-in DataFrame operations.
"""

__version__ = "0.1.0"
