"""Customer churn analytics on Spark: profile, clean, encode, rebalance, model and score."""

__version__ = "0.1.0"
