"""tidemark: event analytics on Spark DataFrames and Structured Streaming.

Operators are plain ``DataFrame -> DataFrame`` functions that compose with
``df.transform``; jobs in :mod:`tidemark.plans` bind them to the event tables
of a shop, its web site, its app marketing, its payment service and its
sensors.  Stream forms live in :mod:`tidemark.streaming`.
"""

__all__ = ["session"]
