"""Readers and writers: warehouse tables, files, payloads, JDBC and sinks."""
