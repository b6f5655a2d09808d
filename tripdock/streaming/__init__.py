"""Incremental jobs that load the data that has arrived since their last run, then stop."""
