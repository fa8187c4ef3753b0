"""Readers and writers: Parquet tables, manifest files, workbooks, CSV and table loads."""
