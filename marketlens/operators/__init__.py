"""Reusable DataFrame operators: cleaning, joins, exact statistics, profiling, aggregates, RFM and MLlib."""
