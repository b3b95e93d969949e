"""Relational operators over the stored ledger, fact and check tables.

Every operator is a pure function from DataFrames to a DataFrame: no
collect, no driver-side loop, so Catalyst prunes columns and pushes filters
into the Parquet scans of the stored tables.
"""
