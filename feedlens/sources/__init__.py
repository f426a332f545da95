"""Readers and writers: Parquet tables, the CSV headline archive, JSON
records, message topics and the topic and entity result tables."""
