"""Analytical transformations that take a ledger or plain DataFrames and return a DataFrame.

Output row order is not guaranteed. Where order matters, it is stored in a column.
"""
