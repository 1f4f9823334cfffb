"""Predefined queries over a directory of archive tables, each a function of (spark, data_dir)."""
