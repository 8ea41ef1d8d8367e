"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames; `queries` applies them to the
stored tables with production parameters. Column names that start with an
underscore are reserved for the operators' own use.
"""
