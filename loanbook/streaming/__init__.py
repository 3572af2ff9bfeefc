"""Incremental jobs over tables that arrive as streams."""
