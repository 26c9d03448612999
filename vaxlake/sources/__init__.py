"""Readers and writers: Parquet tables, bronze envelopes, silver, catalog, search."""
