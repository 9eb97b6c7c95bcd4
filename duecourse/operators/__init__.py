"""Domain-agnostic DataFrame operators. Column names are passed as parameters."""
