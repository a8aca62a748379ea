"""Column expressions shared by the operators: text, parsing, hashing, rounding."""
