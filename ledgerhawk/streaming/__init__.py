"""Structured Streaming jobs over the transaction feed: file ingest, live windows and live fraud alerts."""
