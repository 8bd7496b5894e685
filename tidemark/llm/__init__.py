"""Operators that prepare a text corpus for training language models.

Every operator is a function from DataFrames to a DataFrame; ``jobs`` applies
them to the tables of a folder.
"""
