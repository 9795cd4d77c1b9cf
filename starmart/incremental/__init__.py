"""Stored tables that take in batches of new rows instead of being rebuilt.

Every ``merge`` takes a batch id and typed source rows. It returns False, and changes nothing, if
that id has been applied before. ``file_row`` must keep counting from one batch to the next.
"""
