"""Column expressions: text cleaning, number parsing, partial dates and labelled bands."""
