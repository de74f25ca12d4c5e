"""Reusable DataFrame transformations.

series      previous close, simple and log returns, weighted steps and their expansion
moments     aggregates over weighted steps (count, mean, sample standard deviation)
relational  renaming, date ranges, top-k and ordering
joins       joins that broadcast a small side only after checking its size
"""
