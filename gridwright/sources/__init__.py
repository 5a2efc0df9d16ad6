"""Readers and writers for text files, typed tables, spatially ordered stores and incrementally updated tables."""
