"""Data quality checks that validate feature job assumptions and measure silent data loss."""
