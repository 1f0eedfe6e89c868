"""Readers and writers for tables, raw exports, metadata files and versioned directories."""
