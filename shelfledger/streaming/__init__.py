"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Data from POS terminals and stores can arrive weeks late and must not be dropped, so no job uses a watermark.
Aggregations, deduplication and joins use Spark's state store. It does not support retractions, so jobs that need them
work against their stored tables instead. In both cases, a micro-batch writes only the rows it changes.
"""
