"""Sinks for database tables, the lake and the warehouse."""
