"""Samples, profiles and summaries of the trips.

The ``.sql`` file with the same name as a report defines the equivalent query in DuckDB SQL.
"""
