"""Column expressions used by the feeds, models and reports."""
