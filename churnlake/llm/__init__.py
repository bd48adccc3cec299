"""Operators for preparing language-model training text with Spark.

Each module holds one operator that takes DataFrames, and a job that applies it
to a folder of tables.  Nothing else in the package imports this subpackage.
"""
