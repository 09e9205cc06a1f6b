"""Domain-agnostic DataFrame operators, all designed to handle skewed keys."""
