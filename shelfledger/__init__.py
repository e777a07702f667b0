"""Stock, payment and customer reporting for a retail chain, built on PySpark."""

__version__ = "0.1.0"
