"""Readers and writers for input tables, the quote topic, object storage and persisted tables."""
