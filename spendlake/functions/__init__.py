"""Column expressions: key decoding, field typing, names and money."""
