"""Preparing text, web pages and vectors for training language models.

Each module holds one job, usable on any DataFrame, and a function taking
``(spark, root)`` that applies it to a folder of Parquet tables.
"""
