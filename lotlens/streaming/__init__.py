"""Structured Streaming jobs: the readings feed, the lot register and wide
export files as they arrive.

Every job reads a folder of Parquet files as a stream, keeps its progress in
a checkpoint folder (so a stop and a restart resume after the last committed
micro-batch) and writes its result either through Spark's exactly-once file
sink or, for tables that are updated in place, through ``foreachBatch``
writes that publish a new version of a small table (see
``lotlens.sources.versioned``). Rewriting the same batch again produces the
same version content, so a batch replayed after a failure does no harm.
"""
