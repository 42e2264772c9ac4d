"""DataFrame-to-DataFrame operators: extract, clean, metrics, refresh, reports."""
