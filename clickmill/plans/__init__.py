"""Batch reports and table maintenance.

Each module defines DataFrame transformations. Each transformation has a matching
``run_*(spark, data_dir)`` entry point that applies it to a directory of Parquet tables.
"""
