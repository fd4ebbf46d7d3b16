"""Column expressions and fold helpers shared by the operators."""
