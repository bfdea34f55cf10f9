"""pricemart: retail price and promotion history on Spark.

The package turns captured grocery listing pages and exported product
documents into typed staging rows, maintains a product dimension, price and
promotion facts and two marts with replace-by-key semantics and type-2
history, and publishes the latest-date basket total. Everything is expressed
with DataFrames and Spark SQL so that Catalyst plans it and the work scales
with the cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
