"""Estimation and prediction models trained on the archive."""
