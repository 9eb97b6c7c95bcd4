"""Reports on the portfolio, collections activity and model features."""
