"""Readers and writers: Parquet and CSV tables, audio folders, the model store."""
