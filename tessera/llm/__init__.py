"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame,
and beside it the job that applies it to the stored tables. Nothing else in
the library imports this package.
"""
