"""Atomic, idempotent writes, so an interrupted job leaves no partial output and can be rerun."""
