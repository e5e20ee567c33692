"""Whole jobs over a folder of raw tables.

Each public function takes ``(spark, data_dir)``, reads the raw tables it needs
from ``data_dir`` with fixed schemas, and returns its result as a DataFrame.
Jobs that store tables write them into the session's workspace
(:class:`crease.session.Workspace`) and return the table read back from files.
"""
