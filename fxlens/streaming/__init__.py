"""Structured Streaming forms of the ingest and refresh jobs."""
