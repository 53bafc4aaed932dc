"""Operators that turn a document corpus into language-model training data.

Each takes DataFrames and returns a DataFrame. Texts are read whole, as UTF-8
bytes; a null text has no words. Nothing else in the library imports this package.
"""
