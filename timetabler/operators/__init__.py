"""Relational building blocks: selections, semi joins, attribute joins,
deduplication, sketches and graph iterations over feed tables."""
