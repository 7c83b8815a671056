"""Operators that transform DataFrames into DataFrames or models, with no I/O on user files."""
