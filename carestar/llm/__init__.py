"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; :mod:`carestar.llm.jobs` applies them with their production
settings to a folder of tables.
"""
