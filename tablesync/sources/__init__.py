"""Readers and writers at the edges of a sync: Parquet tables, staged snapshots,
delimited text and JDBC."""
