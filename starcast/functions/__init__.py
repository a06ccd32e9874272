"""Column expressions: arithmetic, similarity formulas and text parsing."""
