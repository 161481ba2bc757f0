"""Jobs over landed transactions and blocks: rollups, daily and hourly features,
the published chain metrics and the partitioned transaction mirror."""
