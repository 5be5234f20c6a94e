"""Operators that turn a corpus of documents into training data.

Each module holds one operator with a general interface, and a thin query that applies it
with production parameters to a whole input table.
"""
