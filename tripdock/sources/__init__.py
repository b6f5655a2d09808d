"""Readers for CSV files and URLs, Parquet datasets and the tables of a data folder."""
