"""Structured Streaming jobs that keep the clean ledger and its summaries current."""
