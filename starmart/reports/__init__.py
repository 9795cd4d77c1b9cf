"""Metrics for the twelve business charts, computed from the star schema.

Orders of all statuses are included unless a report states otherwise. Rows with a null grouping key
are excluded, and each monthly series drops its own first and last month as incomplete.
"""
