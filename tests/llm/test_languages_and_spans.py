"""Languages without samples, long texts with personal data, and the pipeline on odd tables; all rows are made up."""

import random
import re

import pytest

import corpus_pipeline
from crease.llm.language import fit_language_model, language_of
from crease.llm.privacy import PATTERNS, personal_data

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(letters, n, seed):
    generator = random.Random(seed)
    return " ".join("".join(generator.choices(letters, k=5)) for _ in range(n))


def test_no_language_is_left_out(spark):
    rows = [(i, prose("abcde", 30, i), "xx", "s", 1) for i in range(300)] + [(1000 + i, prose("vwxyz", 30, 0), "yy", "s", 1) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = fit_language_model(docs, docs_per_language=20)
    asked = spark.createDataFrame([(1, prose("vwxyz", 20, 7), None, None, 1), (2, prose("abcde", 20, 9), None, None, 1)], SCHEMA)
    assert [r[0] for r in asked.orderBy("doc_id").select(language_of(asked["text"], model)["lang"]).collect()] == ["yy", "xx"]


def test_nothing_to_learn_from_gives_no_language(spark):
    docs = spark.createDataFrame([(1, "some text", None, "s", 9), (2, None, "xx", "s", 0)], SCHEMA)
    for some in (docs, docs.limit(0)):
        found = some.select(language_of(some["text"], fit_language_model(some)).alias("f")).select("f.*").collect()
        assert [tuple(r) for r in found] == [("und", 0.0)] * some.count()


def test_many_addresses_in_one_text_match_a_plain_search(spark):
    # Made-up addresses; more than two blocks of them, some out of range.
    text = "log é\U0001F600 " + "; ".join(f"from 10.{i % 300}.7.{i % 251} ask u{i}@mail.example.org" for i in range(700))
    docs = spark.createDataFrame([(1, text), (2, "other words"), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in personal_data(docs).collect()}
    want = {(m.start(), 0, m.end()) for m in re.finditer(PATTERNS["email"].replace(r"|\G", ""), text)}
    want |= {(m.start(), 1, m.end()) for m in re.finditer(PATTERNS["ip"], text) if all(int(part) < 256 for part in m[0].split("."))}
    assert {tuple(s) for s in found[1] if s["kind"] < len(PATTERNS)} == want and len(want) > 1200
    terms = [s for s in found[1] if s["kind"] == len(PATTERNS)]
    assert not any(s["start"] < end and start < s["end"] for s in terms for start, _, end in want)
    assert found[2] == found[3] == [] and personal_data(docs.limit(0)).count() == 0


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_on_odd_and_empty_tables(spark, scratch_dir, empty):
    item = prose("abcdefgh", 30, 500)
    rows = [(i, prose("abcdefgh", 60, i), "xx", "st"[i % 2], 1) for i in range(40)] + [
        (100, prose("abcdefgh", 60, 3), None, None, None), (101, None, "xx", "s", 0), (102, "", None, "s", 0), (103, "1 2 3", "xx", None, 5),
        (104, prose("abcdefgh", 20, 50) + " " + item + " " + prose("abcdefgh", 20, 51), "xx", "s", 1), (None, prose("abcdefgh", 60, 90), "xx", "t", 1)]
    docs = spark.createDataFrame(rows + rows[:2], SCHEMA)
    (docs.limit(0) if empty else docs).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, scratch_dir)
    assert kept.columns == [*docs.columns, "copy"]
    found = {r["doc_id"] for r in kept.select("doc_id").distinct().collect()}
    assert found <= {*range(40), None} and (not found if empty else len(found) > 25)
