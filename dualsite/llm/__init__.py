"""Operators that turn raw web text into training data for language models.

Each module holds one operator over DataFrames and, beside it, a ``(spark, tables_dir)`` job that
applies it to a table of the corpus. The rest of the library does not depend on this package.
"""
