"""Repayment-risk features, reports and models from loan dues and collection contacts, on Spark."""

__version__ = "0.1.0"
