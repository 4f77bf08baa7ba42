"""Domain-agnostic DataFrame operators for warehouse loading and skew handling."""
