"""Operators for building language-model training data from large text tables.

Each operator takes and returns DataFrames; ``jobs`` holds one function of
``(spark, folder)`` per operator, applied to the tables of a folder.
"""
