"""Readers and writers: feed tables, archives, watchlists and result sinks."""
