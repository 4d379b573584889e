"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; :mod:`larder.llm.jobs` applies
them to a folder of tables.  Nothing else in the package imports this one.
"""
