"""Readers and writers for event tables, raw CSV text and exported reports."""
