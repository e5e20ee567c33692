"""CSV round trips keep awkward text intact."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from crease.schemas import MATCH_INFO
from crease.plans.files import load_predictions_csv
from crease.session import Workspace
from crease.sources.csv_files import infer_types, read_csv_texts, read_inferred_csv, read_match_csv, read_typed_csv, write_csv


def test_match_csv_round_trip(spark, scratch_dir):
    # Made-up match rows: commas, doubled quotes, apostrophes, accents, NULL and empty text.
    rows = [
        (1, "T20", dt.date(2020, 1, 1), "A", "B", 'Kelport Green, "The Arena", Quenton', "A", "bat"),
        (2, "ODI", None, "Vélmont Hérons", "Gal's XI", None, None, None),
        (3, "T20", dt.date(2021, 5, 2), "C", "D", "", "D", "field"),
    ]
    df = spark.createDataFrame(rows, MATCH_INFO)
    write_csv(df, f"{scratch_dir}/matches")
    back = read_match_csv(spark, f"{scratch_dir}/matches")
    assert sorted(back.collect()) == sorted(df.collect())


def test_feature_csv_infers_types(spark, scratch_dir):
    df = spark.createDataFrame([(1, 4, 2.5), (2, None, 3.0)], "match_id long, powerplay_runs int, pct double")
    write_csv(df, f"{scratch_dir}/features")
    back = read_inferred_csv(spark, f"{scratch_dir}/features")
    assert dict(back.dtypes) == {"match_id": "bigint", "powerplay_runs": "bigint", "pct": "double"}
    assert sorted(tuple(r) for r in back.collect()) == [(1, 4, 2.5), (2, None, 3.0)]


AWKWARD = ["a", " a ", "", None, "a\nb", "a\r\nb", "x\r", 'q"q', '"', "\\", "a\\", ",", "NULL", "NaN", "\t", "é\U0001F600", "#c", " ", "007"]


def test_any_value_survives_any_number_of_files(spark, scratch_dir):
    at = dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
    rows = [(i, text, 0.1 * i, at, other) for i, (text, other) in enumerate(zip(AWKWARD, reversed(AWKWARD)))] * 2
    df = spark.createDataFrame(rows, "n long, a string, x double, t timestamp, b string")
    for parts in (1, 5):
        write_csv(df.repartition(parts), f"{scratch_dir}/{parts}", single_file=False)
        assert sorted(read_typed_csv(spark, f"{scratch_dir}/{parts}", df.schema).collect(), key=str) == sorted(df.collect(), key=str)
    with pytest.raises(ValueError):
        write_csv(df.select("a"), f"{scratch_dir}/one")


def test_exports_in_several_files_are_compressed(spark, scratch_dir):
    # Made-up text with quotes and a line break.
    rows = [(i, 'a "b",\r\nc' * 20) for i in range(2000)]
    df = spark.createDataFrame(rows, "a int, b string")
    write_csv(df.repartition(2), f"{scratch_dir}/several", single_file=False)
    files = list(Path(f"{scratch_dir}/several").glob("part-*"))
    assert len(files) == 2 and sum(file.stat().st_size for file in files) < 100_000
    assert sorted(read_typed_csv(spark, f"{scratch_dir}/several", df.schema).collect()) == rows


def test_types_fit_all_files(spark, scratch_dir):
    schema = "a string, b string, c string, d string, e string, f string"
    write_csv(spark.createDataFrame([("1", "1", "2020-01-01", "NA", None, "2020-02-30")], schema), f"{scratch_dir}/1")
    write_csv(spark.createDataFrame([(None, "2.5", "2021-12-31", "1", None, "2020-02-03"), ("-7", ".5", None, "", None, None)], schema),
              f"{scratch_dir}/2")
    both = read_csv_texts(spark, f"{scratch_dir}/1").union(read_csv_texts(spark, f"{scratch_dir}/2"))
    assert [kind for _, kind in infer_types(both)] == ["bigint", "double", "date", "string", "string", "string"]
    assert read_inferred_csv(spark, f"{scratch_dir}/1", f"{scratch_dir}/2").where("a = -7").first()["b"] == 0.5


def test_predictions_files_load_whole_or_not_at_all(spark, scratch_dir):
    # Made-up predictions files, two of them with one bad line.
    header, ws = "match_id,model_name,predicted_label,predicted_probability,predicted_winner\n", Workspace(spark, scratch_dir)

    def load(name, lines):
        with open(f"{scratch_dir}/{name}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(header + lines)
        row = load_predictions_csv(ws, f"{scratch_dir}/{name}.csv").first()
        return row["status"], row["reason"], row["line"], row["n_rows"]

    assert load("broken", "1,RF,1,0.5,A\n2,RF,0\n") == ("rejected", "broken_line", "2,RF,0", 2)
    assert load("value", "1,RF,1,0.5,A\n2,RF,no,0.5,B\n") == ("rejected", "bad_value", "2,RF,no,0.5,B", 2)
    assert load("nameless", "1,,1,0.5,A\n") == ("rejected", "model_name_null", None, 1)
    assert not ws.exists("predictions")
    good = '1,RF,1,0.12345,"Gal\'s, ""XI"" "\n2,RF,0,, B\n'
    assert load("good", good) == ("accepted", None, None, 2)
    stored = sorted(ws.read_all("predictions").collect())
    assert [(r[0], r[2], str(r[3]), r[4]) for r in stored] == [(1, 1, "0.1235", 'Gal\'s, "XI" '), (2, 0, "None", " B")]
    assert load("good", good)[:2] == ("rejected", "key_already_stored")
    assert sorted(ws.read_all("predictions").collect()) == stored and stored[0][5] == stored[1][5] is not None
