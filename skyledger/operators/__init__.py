"""Reusable DataFrame transformations.

All are designed for skewed data, where one city, file or duplicate group holds a third of the rows: a hot key is
either pre-aggregated before the shuffle or split across tasks.
"""
