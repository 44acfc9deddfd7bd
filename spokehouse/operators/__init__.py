"""Generic DataFrame transformations with no trip or weather logic.

Each operator assumes that keys may be heavily skewed and documents how it handles that.
"""
