"""Structured Streaming variants of the landing, ledger-state, label and monitoring jobs."""
