"""Incremental ingestion of the bonus and training feeds with Structured Streaming.

Feeds arrive as Parquet files dropped into a landing folder in load
(``ingested_at``) order.  Each job keeps its progress and operator state in
a checkpoint folder, so it can be stopped after any micro-batch and
restarted without loss or repeats.
"""
