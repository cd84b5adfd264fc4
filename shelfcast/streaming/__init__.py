"""Structured Streaming jobs for scoring, monitoring and retraining.

These jobs do not use watermarks, because duplicates and corrections can arrive months late and must
still be handled. Results are therefore independent of arrival order, batch boundaries and restarts.
"""
