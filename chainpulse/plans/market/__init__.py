"""Market jobs over stored ticks and raw feeds: trailing-window snapshots,
enrichment, group metrics, top lists, feed parsing and tick-store merges."""
