"""Operators that turn a raw text corpus into training data, and the jobs built on them.

Each module holds one operator: a function from DataFrames to a DataFrame. ``jobs`` wires
the operators to a folder of tables. Nothing else in the library imports this subpackage.
"""
