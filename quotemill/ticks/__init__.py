"""Batch jobs on ticks: publishing, backfills of the live tables, and intraday analytics.

Ticks can be heavily skewed by symbol, so no job here sorts or joins all of a symbol's ticks in a single task.
"""
