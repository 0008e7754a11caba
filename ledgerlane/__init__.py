"""Loan schedules, share reconciliation, cascading deletes and constraint checks on Spark.

Every operator takes DataFrames and returns DataFrames; the jobs in
``ledgerlane.plans`` read a folder of Parquet tables and compose them.
"""

__version__ = "0.1.0"
