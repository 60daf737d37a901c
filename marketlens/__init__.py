"""marketlens: Spark-native analytics for marketplace order exports.

The package cleans raw order tables, joins them into one wide analysis
table, reports revenue by period, category and region, scores customers
by recency, frequency and spend, trains random-forest models with MLlib
and refreshes its exports when new files land.  Every step is a lazy
DataFrame transformation; only one-row statistics reach the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
