"""Writers: stage Parquet, CSV exports, table reloads, metric logs, tick store."""

from chainpulse.sinks.files import export_csv, write_partitions, write_stage
from chainpulse.sinks.tables import append_metrics, replace_table
from chainpulse.sinks.ticks import TickStore, first_per_key, new_keys_only

__all__ = [
    "TickStore", "append_metrics", "export_csv", "first_per_key", "new_keys_only",
    "replace_table", "write_partitions", "write_stage",
]
