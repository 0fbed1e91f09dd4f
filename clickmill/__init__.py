"""Web analytics on Spark: load clicks, sign-ups and conversions, then report on them."""

__version__ = "0.1.0"
