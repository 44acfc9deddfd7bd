"""Batch jobs that write to the warehouse.

Every job writes its data before advancing a bookmark, and is safe to rerun after a failure.
"""
