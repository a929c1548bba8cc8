"""Readers and writers: Parquet tables, CSV uploads, meter logs, archives, maps."""
