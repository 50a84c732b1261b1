"""Column functions: cleaning rules, business keys and exact rounding."""
