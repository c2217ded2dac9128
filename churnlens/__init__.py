"""Churn analytics on Spark.

Turns the raw account, payment and listening tables of a subscription music
service into one feature row per account, cleans, encodes, scales and reduces
those features, and trains, cross-validates, tunes and applies churn
classifiers.  Every step is a DataFrame operator or a ``pyspark.ml`` stage, so
the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
