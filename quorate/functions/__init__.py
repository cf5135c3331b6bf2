"""Column expressions for text, dates, measures, votes and exact percentages."""
