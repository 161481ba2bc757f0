"""Structured Streaming jobs over the live feeds: ingestion of frames and of topic
messages into the duplicate-free tick store, quote publishing, and trailing-hour
metrics."""

from chainpulse.streaming.jobs import (
    closed_windows,
    collect_buckets,
    ingest_messages,
    ingest_ticks,
    publish_quotes,
    read_buckets,
    read_ledger,
    read_table_stream,
    read_topic_stream,
)

__all__ = ["closed_windows", "collect_buckets", "ingest_messages", "ingest_ticks", "publish_quotes",
           "read_buckets", "read_ledger", "read_table_stream", "read_topic_stream"]
