"""Readers that turn files into DataFrames with declared columns."""
