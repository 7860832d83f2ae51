"""Readers and writers for Parquet tables, header files, data files and tree reports."""
