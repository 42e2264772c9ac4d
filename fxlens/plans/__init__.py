"""End-to-end dataflows: ingest into the history, refresh and rebuild the metrics."""
