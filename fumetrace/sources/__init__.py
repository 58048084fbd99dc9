"""Readers for the archive and incoming files, and writers for tables and results."""
