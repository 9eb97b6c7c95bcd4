"""Repayment and contact features: per due, per contact, per account and per training window."""
