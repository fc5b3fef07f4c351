"""ranksmith: dealer leaderboards, collaborative filtering and text mining on Spark.

Every job is a function from DataFrames (or a folder of tables) to DataFrames.
The heavy lifting stays inside Spark SQL expressions, window functions,
joins and ``pyspark.ml`` estimators, so Catalyst plans and distributes it.
"""

__version__ = "0.1.0"
