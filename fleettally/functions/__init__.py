"""Column expressions for labels, time periods, numbers, package names and CSV text."""
