"""Column expressions: dates, money, scores and CSV fields."""
