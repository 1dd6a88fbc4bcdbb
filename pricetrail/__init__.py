"""pricetrail: price-series analytics on Spark.

Composable DataFrame functions for keyed, dated numeric series: versioned
snapshots of a wide source, wide-to-long staging, period-over-period change,
rolling and as-of context, yearly statistics, largest moves, a data-quality
suite with a publication gate, and report-ready datasets.
"""

__version__ = "0.1.0"
