"""Relational, stateful, quality and extraction operators over DataFrames."""
