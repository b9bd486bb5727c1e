"""Preparing text for language-model training: cleaning, near-duplicates, mixing, encoding.

Every operator takes DataFrames and column names and reads nothing but the
columns it is given, so extra columns cannot clash with its own.  ``queries``
applies each one to its whole input table.
"""
