"""Streaming monitors that process source rows as they arrive, instead of in a daily batch.

Each ``follow_*`` function takes streaming DataFrames and a directory and returns a ``DataStreamWriter``. Start
it with any trigger and read its output with ``monitor.read_results``. Point-of-sale data can arrive weeks
late, so the monitors use no watermarks and never drop late rows.
"""
