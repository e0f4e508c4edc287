"""End-to-end jobs over a folder of study tables."""
