"""Operators for preparing language-model training data: search, counts, filters, dedup, mixing, packing.

Every operator takes and returns DataFrames.  Functions that take
``(spark, tables_dir)`` run an operator over the whole stored table with its
production parameters.
"""
