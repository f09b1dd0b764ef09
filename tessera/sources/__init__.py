"""Readers and writers: Parquet tables, delimited text, JSON documents, labelled files."""
