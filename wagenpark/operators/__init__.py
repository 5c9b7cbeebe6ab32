"""Domain-agnostic relational operators, parameterized by column name."""
