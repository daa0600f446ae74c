"""Readers and writers: stored tables, the topic-partitioned log store, upload folders and the directory."""
