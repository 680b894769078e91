"""Column expressions: text cleaning, parsing and ratios."""
