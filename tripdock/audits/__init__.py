"""Data quality checks for downloads, raw records and the lake, run before and after a load.

The ``.sql`` file with the same name as a check defines the equivalent DuckDB query.
"""
