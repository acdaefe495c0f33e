"""Operators for preparing language-model training data with Spark.

Every operator takes a DataFrame and returns one; ``jobs`` applies them to whole
tables of a data folder.
"""
