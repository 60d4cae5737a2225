"""Readers and writers: Parquet tables, Bronze CSV deliveries, Silver, reports."""
