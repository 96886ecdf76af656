"""A monthly profit-and-loss warehouse by product, built on Spark."""

__version__ = "0.2.0"
