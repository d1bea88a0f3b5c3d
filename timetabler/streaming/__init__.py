"""Structured Streaming jobs: archive ingest, current-version upsert, the
flagship board and hourly stop departures, each restartable from its
checkpoint without loss or double counting."""
