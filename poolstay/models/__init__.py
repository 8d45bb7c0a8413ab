"""Spark ML models of liquidity provider behaviour."""
