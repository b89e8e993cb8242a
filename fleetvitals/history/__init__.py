"""Trend analysis over historical collections.

Collections can overlap, arrive late or be loaded twice, so every job first deduplicates to one row per measurement.
"""
