"""Predefined queries over the retail tables.

Each query takes a SparkSession and the input data directory, and returns a DataFrame. Queries that
write output use a new directory under ``spark.checkpoint.dir`` unless an output directory is given.
"""
