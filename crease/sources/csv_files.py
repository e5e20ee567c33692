"""CSV files at the edges: typed loads of match, ball and prediction files, and CSV exports.

Quoting follows the relational CSV convention: fields holding commas or quotes are
quoted, quotes inside are doubled, an empty unquoted field is NULL and ``""`` is an
empty string.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.columns import DECIMAL_TEXT
from crease.schemas import DELIVERIES, MATCH_INFO

# Columns of an uploaded predictions file, in file order.
PREDICTION_FILE = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("predicted_label", T.IntegerType()),
    T.StructField("predicted_probability", T.DoubleType()),
    T.StructField("predicted_winner", T.StringType()),
])

# Both sides keep outer spaces and microseconds, and end lines with a line feed only, so that fields may hold any
# line break.  Reading such fields takes a whole file in one task, hence the bound on rows per file when writing.
_BOTH = {"header": "true", "escape": '"', "quote": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
         "ignoreTrailingWhiteSpace": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
         "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# A null marker that no text holds, so a quoted "" reads as an empty string; an empty unquoted field still
# reads as NULL.
_READ = {**_BOTH, "multiLine": "true", "nullValue": "\u0001null\u0001"}
_WRITE = {**_BOTH, "nullValue": "", "emptyValue": '""'}
#: Rows in a file at most, unless a single file is asked for.
FILE_ROWS = 1_000_000
#: Holds a line whose number of fields is wrong, as it stands in the file.
BROKEN_LINE = "broken_line"


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV read with a fixed schema; columns are taken by position."""
    return spark.read.options(**_READ, mode="FAILFAST").schema(schema).csv(path)


def read_csv_lines(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Every line of a headed CSV, the fields as text by position; a line with too few or too many is kept as :data:`BROKEN_LINE`."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*names, BROKEN_LINE]])
    return spark.read.options(**_READ, mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN_LINE).schema(schema).csv(path)


def read_csv_texts(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV with the header's names and every field as the text that was exported."""
    return spark.read.options(**_READ, mode="FAILFAST").csv(path)


def read_match_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_typed_csv(spark, path, MATCH_INFO)


def read_delivery_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_typed_csv(spark, path, DELIVERIES)


def read_prediction_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_typed_csv(spark, path, PREDICTION_FILE)


def infer_types(texts: DataFrame) -> list[tuple[str, str]]:
    """(column, type) for columns of text: the first of bigint, double, date and string that fits all values.

    NULL fits any type; a column without values is a string.  One pass over the rows, one row to the driver.
    """
    def all_fit(name: str, pattern: str, kind: str) -> Column:
        value = F.col(f"`{name}`")
        return F.bool_and(F.when(value.isNotNull(), value.rlike(pattern) & value.try_cast(kind).isNotNull()))

    kinds = [("bigint", r"^[+-]?[0-9]+$"), ("double", DECIMAL_TEXT), ("date", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")]
    fits = texts.agg(*[all_fit(name, pattern, kind).alias(f"{i} {kind}")
                       for i, name in enumerate(texts.columns) for kind, pattern in kinds]).first()
    return [(name, next((kind for kind, _ in kinds if fits[f"{i} {kind}"]), "string")) for i, name in enumerate(texts.columns)]


def read_inferred_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Headed CSV files with the same columns, each column typed by what fits in all of them."""
    texts = reduce(DataFrame.unionByName, [read_csv_texts(spark, path) for path in paths])
    return texts.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, kind in infer_types(texts)])


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a headed CSV into a new folder, as one file or in gzipped files of up to :data:`FILE_ROWS` rows.

    NULL is an empty field, empty text a quoted one.  The files give back every value with :func:`read_typed_csv`.
    In a table of one column a NULL would be a blank line, which readers skip, so such a table is refused.
    """
    if len(df.columns) < 2:
        raise ValueError("a CSV table needs at least two columns")
    files = df.coalesce(1) if single_file else df
    options = {} if single_file else {"maxRecordsPerFile": FILE_ROWS, "compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
    files.write.options(**_WRITE, **options).csv(path)
