"""Operators that turn raw text into training data for language models.

Each module holds one operator, which works on any DataFrame with an id and a text column, and
the named job that applies it to the tables of a corpus folder.
"""
