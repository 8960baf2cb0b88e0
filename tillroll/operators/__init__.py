"""Model building and reusable relational operators (ranking, pairing, itemsets)."""
