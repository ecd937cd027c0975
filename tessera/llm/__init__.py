"""Operators that prepare text for training language models.

Each module holds one operator: a function of DataFrames for general use, and a
``*_job(spark, data_dir)`` function that applies it to the stored tables.
"""
