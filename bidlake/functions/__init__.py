"""Column expressions: batch tags, time handling and JSON payload fields."""
