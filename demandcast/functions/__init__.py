"""Column expressions shared by the batch and streaming jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""
