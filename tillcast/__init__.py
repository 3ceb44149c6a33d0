"""Revenue analytics and forecasting for a chain of shops, built on PySpark."""

__version__ = "0.2.0"
