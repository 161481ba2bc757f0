"""Readers for landed tables and files."""

from chainpulse.sources.tables import metric_log_table, read_table, ticks_table

__all__ = ["metric_log_table", "read_table", "ticks_table"]
