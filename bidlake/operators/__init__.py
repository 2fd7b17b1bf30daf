"""Reusable DataFrame operators: filters, joins, aggregates, maintenance, quality."""
