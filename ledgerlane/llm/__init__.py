"""Preparing training text: quality rules, near duplicates, personal data,
source mixing, tokenization, scoring, search and web archives.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to a folder of ``<table>.parquet`` tables.
"""
