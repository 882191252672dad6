"""Relational operators over transaction DataFrames."""
