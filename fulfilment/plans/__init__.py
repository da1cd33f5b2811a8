"""Runnable jobs: each reads the landed tables from a source folder, runs the operators and
lands or returns the result. Every job takes ``(spark, source_dir)``."""
