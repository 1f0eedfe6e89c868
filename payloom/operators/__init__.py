"""Skew-resistant DataFrame operators parameterized by column name."""
