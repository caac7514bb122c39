"""Readers and writers: Parquet, JSON Lines, CSV, text and object stores."""
