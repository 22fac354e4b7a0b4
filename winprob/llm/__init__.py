"""Operators for preparing training text: search, deduplication, filters, packing, scoring.

Nothing else in the library imports this package.
"""
