"""Operators that turn raw documents into training data.

Each module holds one operator with a general interface and, at its end, a
job of ``(spark, data_dir)`` that applies it to a whole stored table.
"""
