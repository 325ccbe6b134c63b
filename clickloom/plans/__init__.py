"""Analyses and jobs, with one package per domain.

In every package, ``queries`` contains the entry points that take ``(spark, data_dir)``, and ``sql`` contains the
equivalent DuckDB SQL for cross-checking. ``jobs`` contains the end-to-end jobs that read and write files. The other
modules take and return DataFrames.

A query that persists data, such as a model, a graph or quarantined lines, also takes an ``output`` folder, which
defaults to a new folder inside the shared checkpoint folder.
"""
