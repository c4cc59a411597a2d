"""Sink tables: catalog tables, compaction and connector writes."""
