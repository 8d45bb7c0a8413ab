"""Retention analytics for liquidity pools, on Spark.

The library ingests and decodes pool logs, derives one censored lifetime per liquidity provider (LP)
and measures the effect of reward campaigns on LP retention.
"""

__version__ = "0.1.0"
