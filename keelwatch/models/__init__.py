"""Machine learning models that estimate from data what the heuristic formulas assume."""
