"""Read-only queries for scores, KPIs, screens and checks. Each returns a DataFrame and writes no tables."""
