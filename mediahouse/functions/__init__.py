"""Column expressions and helpers used by the operators."""
