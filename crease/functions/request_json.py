"""Parse scoring request bodies into structured columns (an Arrow-batched pandas UDF).

A body must be a JSON object whose ``rows`` holds a list of objects.  Telling a
number 0 from the text "0", and keeping a number's text as written, needs the
JSON value types, so this one step runs in Python; everything after it (key
checks, exploding rows, numeric coercion, scoring) is Spark expressions.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARSED_BODY = T.StructType([
    T.StructField("error", T.StringType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("elements", T.ArrayType(T.StructType([
        T.StructField("keys", T.ArrayType(T.StringType())),
        T.StructField("values", T.ArrayType(T.StringType())),
    ]))),
])

#: Parsed bodies take many times the memory of their text, so a task holds no more of them than this.
BODIES_AT_ONCE = 200


class _Number(str):
    """A JSON number kept as the text it was written with."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _loads(text):
    return json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_reject_constant)


def _storable(text: str) -> str:
    """The text with lone surrogates, which an escape can make and UTF-8 can't hold, as question marks."""
    return text.encode("utf-8", "replace").decode("utf-8")


def _as_text(value):
    if value is None:
        return None
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, str):
        return _storable(str(value))
    return _storable(json.dumps(value, separators=(",", ":"), ensure_ascii=False))


def _is_empty(value) -> bool:
    if isinstance(value, _Number):
        return float(value) == 0.0
    return value is None or value is False or value == "" or value == [] or value == {}


def parse_body(body: str | None) -> dict:
    """error ('no_rows', 'bad_rows' or None), n_rows, keys in first-seen order, and each element's pairs."""
    try:
        doc = _loads(body) if body else None
    except (ValueError, RecursionError):  # not JSON, or nested too deeply to be a request
        doc = None
    if not isinstance(doc, dict):
        return {"error": "no_rows", "n_rows": None, "keys": None, "elements": None}
    rows = doc.get("rows")
    if _is_empty(rows):
        return {"error": "no_rows", "n_rows": len(rows) if isinstance(rows, list) else None,
                "keys": None, "elements": None}
    if not isinstance(rows, list):
        return {"error": "bad_rows", "n_rows": None, "keys": None, "elements": None}
    if not all(isinstance(element, dict) for element in rows):
        return {"error": "bad_rows", "n_rows": len(rows), "keys": None, "elements": None}
    seen: dict[str, None] = {}
    elements = []
    for element in rows:
        for key in element:
            seen.setdefault(_storable(key), None)
        elements.append({"keys": [_storable(key) for key in element], "values": [_as_text(v) for v in element.values()]})
    return {"error": None, "n_rows": len(rows), "keys": list(seen), "elements": elements}


@F.pandas_udf(PARSED_BODY)
def _parse_bodies(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for bodies in batches:
        for start in range(0, len(bodies), BODIES_AT_ONCE):
            some = bodies.iloc[start:start + BODIES_AT_ONCE]
            yield pd.DataFrame([parse_body(b) for b in some], columns=PARSED_BODY.fieldNames())


def parsed_body(body: Column) -> Column:
    """The struct of :func:`parse_body` for a column of body texts.

    Spark repeats a deterministic function for filters on its result, each time in more Python workers, so this one
    is declared otherwise: every body is parsed once.
    """
    return _parse_bodies.asNondeterministic()(body)
