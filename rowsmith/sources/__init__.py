"""Readers: Parquet tables, text lines, delimited records, small files, archives,
catalog tables, JDBC tables and topic records."""
