"""Readers and writers: Parquet tables, delimited text, flat files and workbooks."""
