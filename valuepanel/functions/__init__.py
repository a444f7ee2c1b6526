"""Column expressions used by the operators (dates, period keys, names, guarded aggregates)."""
