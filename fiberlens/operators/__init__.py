"""Relational operators: dedup, joins, aggregates and graph components."""
