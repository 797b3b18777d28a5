"""Column expressions: parsing, valuation formulas, risk measures and flags."""
