"""Operators for preparing language-model training text: cleaning, deduplication, scoring, mixing and tokenizing.

Every operator takes DataFrames and the names of the columns it reads, and returns a DataFrame with defined
columns; other input columns are ignored, so their names can't clash. Nothing outside this package imports it.
"""
