"""Generic, skew-resistant DataFrame operators. None of them sends all rows for a key to a single task."""
