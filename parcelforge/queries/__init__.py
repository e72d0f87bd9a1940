"""Stored Spark SQL queries, run by name with `parcelforge.sources.named_queries`."""
