"""Generic DataFrame transformations that are independent of any specific table.

All operators assume that keys may be heavily skewed: they aggregate before shuffling, bound the size of windows and
arrays, and salt hot keys in joins.
"""
