"""Column expressions: JSON documents and time conversions."""
