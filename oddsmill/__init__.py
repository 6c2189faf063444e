"""A PySpark engine that turns on-chain prediction-market exchange logs into fills, trades and analytics."""

__version__ = "0.1.0"
