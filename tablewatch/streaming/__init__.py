"""Checks on streams: windows, freshness, de-duplication, late rows, per-batch
runs and alerting."""
