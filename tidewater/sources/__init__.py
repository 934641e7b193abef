"""Readers and writers for the raw tables, report folders and log partitions."""
