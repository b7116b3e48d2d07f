"""Column expressions: lenient casts, calendar parts and message encoding."""
