"""Structured Streaming jobs: feed ingest and scoring, relay-line reassembly, live counts, event-time windows, backfill."""
