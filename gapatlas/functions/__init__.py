"""Column expressions and small executor-side helpers shared by the operators."""
