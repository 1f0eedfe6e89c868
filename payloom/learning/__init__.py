"""Models and feature transformers that are fitted, saved and later applied to new data."""
