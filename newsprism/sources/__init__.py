"""Readers and writers: stored tables, the article message stream and lake sinks."""
