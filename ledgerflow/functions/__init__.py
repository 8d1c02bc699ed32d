"""Column expressions for cleaning, parsing and fingerprinting statement fields."""
