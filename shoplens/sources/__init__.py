"""Readers and writers: Parquet tables, text logs, Avro, JSON documents, JDBC and message streams."""
