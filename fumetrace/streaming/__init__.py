"""Structured Streaming jobs that incrementally update tables as lines and files arrive.

A line may arrive weeks late or be redelivered after any delay, and must still be counted exactly once.
No watermark can support that, and without one the state store would keep every key on the executors
indefinitely. These jobs therefore persist their state in tables, and each micro-batch reads back only
the runs it affects.
"""
