"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames and the job that applies it to a
folder of tables. Nothing else in the library imports this subpackage. The
Python parts run inside Spark tasks, so the package must be importable on the
executors (installed there, or shipped with ``--py-files``).
"""
