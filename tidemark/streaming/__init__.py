"""Structured Streaming forms of the jobs: bounded-table runs, restarts, exactly-once outputs."""
