"""Reports over the cleaned tables.

Orders are pre-aggregated to one row per restaurant, customer or day before any join or window, so
hot keys do not cause data skew.
"""
