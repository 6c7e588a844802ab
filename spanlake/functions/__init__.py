"""Column functions: span extraction, JSON line inspection and token tests."""
