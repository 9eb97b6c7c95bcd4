"""Repayment and contact models, trained on Spark using the full dataset."""
