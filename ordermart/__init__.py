"""A star-schema warehouse for online order data, built and analysed with PySpark."""

__version__ = "0.1.0"
