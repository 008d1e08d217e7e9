"""Operators that turn a corpus of texts into training data.

Nothing else in the library imports this subpackage. Every operator takes
DataFrames and returns one; a text that is NULL counts as empty unless the
operator's docstring says otherwise, and columns an operator does not name are
left alone.
"""
