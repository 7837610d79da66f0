"""Marketing and e-commerce analytics on Spark, from raw exports to campaign and product reports."""

__version__ = "0.1.0"
