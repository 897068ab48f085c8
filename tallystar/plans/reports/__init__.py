"""Analytical reports on the warehouse.

Unless a report says otherwise, rows are not deduplicated, amounts are never converted between currencies,
and reports that use the code list put null and unlisted codes in a single null group.

Window functions run only on rows pre-aggregated by day or month, so the date range bounds partition size
regardless of customer or currency skew. Other orderings use :mod:`tallystar.operators.running`.
"""
