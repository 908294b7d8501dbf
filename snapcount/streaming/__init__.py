"""Incremental and streaming forms of the jobs (file streams with foreachBatch)."""
