"""Readers for topic tables, file and Kafka streams, and versioned Parquet tables."""
