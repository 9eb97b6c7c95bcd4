"""Multi-step pipelines that write tables and keep them up to date."""
