"""Skew-tolerant DataFrame operations for archives dominated by a single run, instrument or sample."""
