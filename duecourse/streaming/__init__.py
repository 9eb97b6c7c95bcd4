"""Structured Streaming jobs that incrementally update tables as dues and contacts arrive.

Rows can arrive weeks late and be redelivered after any delay, so no job uses a watermark. Each job
matches its batch counterpart regardless of arrival order, micro-batch boundaries and restarts.
"""
