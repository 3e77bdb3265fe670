"""Structured Streaming jobs: the profile job and its incremental store, ingest streams,
the stateful profile stream, minute counts, log streams and keyed publishing."""
