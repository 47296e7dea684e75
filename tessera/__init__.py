"""tessera: network, geo-temporal and statistical analysis of large tables on Spark.

Every operator is a function from DataFrames to DataFrames built on Spark SQL
and MLlib. ``tessera.plans`` holds the whole jobs, each a function of
``(spark, tables_dir)`` that reads the input tables and returns a DataFrame.
"""

__version__ = "0.1.0"
