"""crease: Spark-native analytics for ball-by-ball limited-overs cricket records.

The package loads and validates match headers and ball rows, derives innings
totals, winners, phase scoring and head-to-head history, trains and compares
classifiers on a chronological split, builds evaluation and dashboard tables,
and scores new feature rows in batch or as a stream.

Layout:
    sources/    readers and writers for raw tables, CSV files and YAML drops
    functions/  column expressions shared by many operators
    operators/  DataFrame-to-DataFrame building blocks
    plans/      whole jobs over a folder of raw tables, taking (spark, data_dir)
    streaming/  Structured Streaming versions of the scoring jobs
"""

__version__ = "0.1.0"
