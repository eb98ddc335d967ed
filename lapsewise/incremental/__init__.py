"""Incremental loads that update stored tables from feeds without a full rebuild."""
