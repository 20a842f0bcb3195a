"""General-purpose DataFrame operators that stay distributed and exact on large, skewed tables."""
