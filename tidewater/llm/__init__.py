"""Operators that prepare text corpora for language-model training.

Every module holds one operator with a general interface and a ``*_job`` function
``(spark, source_dir)`` that applies it to a whole landed table.
"""
