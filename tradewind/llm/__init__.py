"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of stored tables.  Nothing else in the library imports this subpackage.
"""
