"""Warehouse transformations: DataFrame-to-DataFrame functions that are independent of storage paths.

Most are lazy. The few that number rows or reuse an aggregate materialize it in the shared scratch directory first.
"""
