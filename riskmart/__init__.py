"""Credit-risk data mart, default models and model monitoring on PySpark."""

__version__ = "0.2.0"
