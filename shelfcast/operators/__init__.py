"""Table-agnostic DataFrame operators that take column roles from a ``FeatureSpec``."""
