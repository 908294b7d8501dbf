"""Whole jobs over a folder of landed tables.

Each job function takes ``(spark, tables_dir)`` plus optional parameters and
returns a DataFrame; the DataFrame-level operators they are built from are
exported next to them for use on any input.
"""
