"""Domain-agnostic DataFrame operators, parameterised by key, ordering and flag columns."""
