"""Column expressions for safe arithmetic, months, hierarchy levels, text formatting and JSON."""
