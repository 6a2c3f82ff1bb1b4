"""Operators over DataFrames: per-key picks, merges, constraints, quality reports, layout."""
