"""Analyses, each implemented as a function from input DataFrames to an output DataFrame."""
