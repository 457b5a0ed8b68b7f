"""Readers with explicit schemas, feed parsing and the stored-table sinks."""
