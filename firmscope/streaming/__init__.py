"""Structured Streaming jobs that process files arriving in an inbox folder.

Log entries can arrive days late and must not be dropped, so no job sets a watermark. Jobs that
maintain one current row per key keep fixed-size state per key in RocksDB. Jobs that need a history
of individual entries store it in Parquet instead.
"""
