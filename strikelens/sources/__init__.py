"""Readers and writers for Parquet tables, workbooks, volume reports, exports and stored tables."""
