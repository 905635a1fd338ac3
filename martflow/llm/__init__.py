"""Text corpus preprocessing for language model training.

Operators take and return DataFrames; ``queries`` connects each one to a directory of Parquet tables. Nothing else in
martflow depends on this package. ``documents`` describes the edge-case handling shared by all document operators.
"""
