"""Batch jobs and reports, organized by domain.

Each module first defines its transformations on DataFrames or a ``Lake``. Entry points that take
``(spark, data_dir)`` run them on a directory of input tables and return the result.
"""
