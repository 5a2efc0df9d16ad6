"""Operators from DataFrames to DataFrames: selection, nearest neighbours, joins, grids and unions."""
