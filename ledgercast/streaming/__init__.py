"""Structured Streaming jobs that keep stored tables up to date.

There are no watermarks, so late data updates the stored results instead of being dropped. Every table tracks its
committed batches, so a stream can stop or fail at any point and resume without losing or duplicating rows.
"""
