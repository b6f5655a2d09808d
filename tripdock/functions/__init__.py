"""Column expressions for CSV cells, CSV lines, months and measurements."""
