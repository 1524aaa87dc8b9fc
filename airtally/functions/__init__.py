"""Column expressions for parsing and formatting the feed's text, timestamps and JSON."""
