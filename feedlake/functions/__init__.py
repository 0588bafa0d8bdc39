"""Column expressions: article keys, dates, tags and text."""
