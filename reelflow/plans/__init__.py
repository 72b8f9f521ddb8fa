"""Whole jobs over the tables of a data folder; each takes (spark, data_dir, ...)."""
