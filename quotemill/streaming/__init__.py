"""Structured Streaming jobs for the tick topic, quote responses and corrections.

Every `start_...` function takes a streaming DataFrame, its output tables and a `StreamRun`, and returns the
running query. All queries resume from their checkpoint without data loss or duplicates.
"""
