"""Readers and writers for catalog tables, buckets and file formats."""
