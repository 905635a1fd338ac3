"""Warehouse loads, public-data cleaning and retail market data marts on PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` all readers and
writers, ``plans`` the batch jobs and ``streaming`` the file-based streaming jobs.
"""

__version__ = "0.1.0"
