"""Readers and writers: typed tables, ingestion with quarantine, JDBC."""
