"""Column expressions for parsing and encoding event, request and file formats."""
