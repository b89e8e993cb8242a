"""General-purpose DataFrame operators that stay exact and parallel under key skew."""
