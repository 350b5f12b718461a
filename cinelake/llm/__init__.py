"""Corpus preparation for language-model training: filters, near-duplicate removal, mixing and token files.

Each module holds one operator as a function from DataFrame to DataFrame. ``queries`` applies them to a folder of
source tables. Nothing else in the library imports this package.
"""
