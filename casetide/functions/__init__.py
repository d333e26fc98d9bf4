"""Column expressions for dates, CSV cells, exact moments and rates."""
