"""Reusable DataFrame operators: cleaning, quantiles, keys, joins, profiling, measures, star."""
