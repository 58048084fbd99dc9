"""Batch jobs that write their output to caller-specified directories."""
