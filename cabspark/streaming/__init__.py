"""Incremental jobs: trip files and log rows processed once as they arrive."""
