"""Readers and writers: Parquet tables, CSV files, the topic log and the model store."""
