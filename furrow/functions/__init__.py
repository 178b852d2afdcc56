"""Column expressions: keyed hashing, schema predicates and derived columns."""
