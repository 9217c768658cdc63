"""Operators that turn a text corpus into training data for language models.

The rest of the library does not depend on this package. Operators that add columns preserve all input rows and
columns, except that an output column overwrites an input column of the same name.
"""
