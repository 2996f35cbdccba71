"""Operators that prepare a text corpus for training a language model.

Each operator module works on DataFrames; ``jobs`` applies the operators to the tables in a data
directory. The rest of the library does not depend on this package.
"""
