"""Structured Streaming versions of the weekly sales aggregates, fed by till lines as they are posted."""
