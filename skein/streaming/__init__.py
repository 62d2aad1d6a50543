"""Incremental jobs over landing folders: running counts, merged totals, late-data handling."""
