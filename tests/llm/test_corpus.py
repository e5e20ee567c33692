"""Corpus operators against plain versions of the same rules, on small rows made up here."""

import os
import random
import re
import textwrap

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from crease.llm.components import connected_components
from crease.llm.decontamination import benchmark_matches
from crease.llm.fingerprints import fingerprints, likeness, minus, plus
from crease.llm.language import fit_language_model, language_of
from crease.llm.licenses import FREE, RULES, SENTENCES, license_notices
from crease.llm.lines import drop_repeated_lines
from crease.llm.mixing import mix_sources, weights_in_turn
from crease.llm.passages import COVERS, drop_repeated_passages
from crease.llm.privacy import personal_data, sanitised, span_list
from crease.llm.simhash import _byte_masks, _spanning_links, near_duplicates
from crease.llm.tokens import _edit, _pieces, _tree

WORDS = [a + b for a in "b d f k l m n p r s t v".split() for b in "a e i o u ar el in os un".split()]
SCHEMA = "doc_id long, text string, lang string, source string, doc string, n_lines int, content int"
NOTICE = "This notice is the same in all documents of the site."


def prose(n_words, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


@pytest.fixture(scope="module")
def rows():
    """Ordinary texts beside NULL, empty and blank ones, repeated rows, a missing id and a very long text."""
    texts = {i: prose(120, i % 9) + "\n" + (NOTICE if i % 2 else f"  {NOTICE.upper()} ") + "\nend" for i in range(1, 15)}
    made = [(i, t) for i, t in texts.items()] + [(3, texts[3]), (None, texts[4]), (20, None), (21, ""), (22, " \n "),
                                                (23, prose(30000, 99)), (24, "12 34!")]
    return [(i, t, "xx", "s" if (i or 0) % 3 else None, "clash", 7, 8) for i, t in made]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_lines_stay_only_in_the_largest_id(docs, rows):
    found = drop_repeated_lines(docs).collect()
    assert len(found) == len(rows) and found[0]["doc"] == "clash"
    for row in found:
        if row["doc_id"] in range(1, 14):
            assert NOTICE.lower() not in row["text"].lower() and row["n_lines"] == 3 and row["n_dropped"] >= 1
    assert [r["n_dropped"] for r in found if r["doc_id"] == 14] == [0]
    assert [(r["text"], r["n_lines"]) for r in found if r["doc_id"] == 20] == [("", 1)]


def test_repeated_passages_match_plain_search(docs, rows):
    first = {}
    windows = {k: [tuple(w[j:j + 50]) for j in range(len(w) - 49)] for k, w in enumerate((r[1] or "").split() for r in rows)}
    order = [-1 if r[0] is None else r[0] for r in rows]
    for k, some in windows.items():
        for window in some:
            first[window] = min(first.get(window, order[k]), order[k])
    want = []
    for k, row in enumerate(rows):
        words = (row[1] or "").split()
        gone = {j + i for j, window in enumerate(windows[k]) if first[window] < order[k] for i in range(50)}
        want.append((row[0] or -1, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    found = [(r[0] or -1, *r[1:]) for r in drop_repeated_passages(docs).collect()]
    assert sorted(found) == sorted(want)


def test_covers_hold_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_near_duplicates_group_copies(docs, rows):
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    component = {r["doc_id"]: r["component_id"] for r in found}
    assert component[10] == 1 and component[12] == 3 and component[23] == 23
    assert component[20] == component[21] == component[22] == 20
    assert component[4] is None and component[13] is None  # the copy without an id counts as the smallest
    assert near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_and_groups_match_a_plain_computation(spark):
    def plain(text: str) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    base = prose(400, 77).split()
    texts = [(i, " ".join([*base[:i], "Changed", *base[i + 1:]])) for i in range(0, 400, 8)]
    texts += [(1000 + i, prose(3 + i, 900 + i)) for i in range(30)] + [(2000, None), (2001, " \n"), (2002, "É É a\tB")]
    prints = {i: plain(text) for i, text in texts}
    groups = {i: {i} for i in prints}
    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= 4 and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[j]:
                    groups[k] = groups[i]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {
        i: (f"{prints[i]:016x}", min(groups[i])) for i in prints}
    assert len({min(g) for g in groups.values()}) < len(texts) - 20  # the changed copies do form groups


def test_byte_masks_and_links_miss_no_near_fingerprint():
    generator = np.random.default_rng(3)
    masks = [m % (1 << 64) for m in _byte_masks(4)]
    for _ in range(2000):
        flips = sum(1 << int(b) for b in generator.choice(64, 4, replace=False))
        assert any(flips & mask == 0 for mask in masks)
    prints = generator.integers(0, 1 << 12, 200)
    root = {int(p): int(p) for p in prints}
    for a, b in _spanning_links(prints, 2):
        assert bin(a ^ b).count("1") <= 2
        old, new = root[a], root[b]
        root = {p: new if r == old else r for p, r in root.items()}
    assert all(root[int(a)] == root[int(b)] for a in prints for b in prints if bin(int(a ^ b)).count("1") <= 2)


def test_components_of_a_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain.union(spark.createDataFrame([(99, 98)], "a long, b long"))).collect()
    assert {r["node"]: r["root"] for r in found} == {**{i: 0 for i in range(61)}, 98: 98, 99: 98}


def test_mix_meets_targets_and_agrees_on_reruns(docs, spark):
    def mix():
        return sorted(map(str, mix_sources(docs, weights_in_turn(docs, (5, 2, 1)), 1.5).collect()))
    found = mix_sources(docs, weights_in_turn(docs, (5, 2, 1)), 1.5).collect()
    assert mix() == mix() and {r["copies"] for r in found} <= {0, 1, 2}
    for source in {r["source"] for r in found}:
        own = [r for r in found if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    assert mix_sources(docs.limit(0), weights_in_turn(docs.limit(0), (1,)), 1.5).count() == 0


def test_languages_are_told_apart(spark):
    tongues = {"aa": WORDS[:40], "bb": WORDS[70:]}
    made = [(i, " ".join(random.Random(i).choices(tongues[lang], k=60)), lang) for i in range(80) for lang in tongues]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = fit_language_model(table.where("doc_id < 40"))
    found = table.where("doc_id >= 40").select("lang", language_of(F.col("text"), model).alias("f")).collect()
    assert all(r["lang"] == r["f"]["lang"] and 0 <= r["f"]["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string").select(language_of(F.col("text"), model).alias("f"))
    assert [r["f"]["lang"] for r in odd.collect()] == ["und"] * 3


def test_a_language_with_very_many_documents_is_learned(spark):
    many = spark.range(3_000_000).select(F.concat(F.lit("bada fede "), F.col("id").cast("string")).alias("text"), F.lit("aa").alias("lang"))
    few = spark.createDataFrame([("dabe afed deab", "bb")], "text string, lang string")
    model = fit_language_model(many.union(few), docs_per_language=2)
    found = few.select(language_of(F.lit("bada fede"), model).alias("f")).first()
    assert found["f"]["lang"] == "aa" and found["f"]["score"] > 0.9


def test_fingerprints_add_up_and_compare(spark):
    parts = [prose(8, i) for i in range(40)]
    texts = ["\n".join(parts), "\n".join(reversed(parts)), "\n".join(parts[:20]), "\n".join(parts[20:]), None, " "]
    made = fingerprints(spark.createDataFrame(list(enumerate(texts)), "n int, text string"))
    f = {r["n"]: F.array(*map(F.lit, r["fingerprint"])) for r in made.collect()}
    one = spark.range(1).select(
        f[0] == f[1], plus(f[2], f[3]) == f[0], minus(f[0], f[3]) == f[2], f[4] == f[5],
        likeness(f[0], f[1]), likeness(f[0], f[2]), likeness(f[2], f[3]), likeness(f[4], f[5])).first()
    assert all(one[:4]) and one[4] == 1 and one[7] == 1 and one[6] < 0.4 < one[5] < 0.9


def test_repeated_rows_and_other_columns_keep_their_fingerprints(spark):
    texts = [(1, "One. Two. Two.\nThree.", 5), (1, "One. Two. Two.\nThree.", 5), (2, "One. Two. Two.\nThree.", None), (3, None, 1), (3, None, 1), (3, "", 1)]
    made = fingerprints(spark.createDataFrame(texts, "row int, text string, copies int"))
    found = sorted((r["row"], r["copies"] or 0, r["fingerprint"][0]) for r in made.collect())
    assert made.columns == ["row", "copies", "fingerprint"]
    assert found == [(1, 5, 4), (1, 5, 4), (2, 0, 4), (3, 1, 0), (3, 1, 0), (3, 1, 0)]
    assert made.select("fingerprint").distinct().count() == 2


def test_fingerprints_of_millions_of_equal_lines(spark):
    n = 2_200_000
    texts = spark.range(1).select(F.explode(F.array(F.repeat(F.lit("a\n"), F.lit(n)), F.repeat(F.lit("a\n"), F.lit(n // 2)))).alias("text"))
    whole, half = sorted((r["fingerprint"] for r in fingerprints(texts).collect()), reverse=True)
    assert whole[0] == n and whole == [2 * x for x in half] and set(whole[5:]) == {0, n}
    whole, half, none = (F.array(*[F.lit(x).cast("long") for x in f]) for f in (whole, half, [0] * len(half)))
    assert spark.range(1).select(likeness(whole, whole), likeness(whole, none), likeness(whole, half)).first()[:] == (1, 0, 0)


def test_benchmark_items_are_found_and_clean_texts_left(spark):
    items = [(i, prose(35, 1000 + i)) for i in range(5)]
    near = " ".join(items[1][1].split()[1:])  # lacks the first word
    texts = [(1, prose(50, 1) + " " + items[0][1] + " " + prose(50, 2)), (2, prose(9, 3) + "\n" + near.upper() + "."),
             (3, prose(200, 4)), (4, None), (5, ""), (6, " ".join(items[2][1].split()[:15]))]
    found = benchmark_matches(spark.createDataFrame(texts, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 0), (2, 1)}
    assert [(r["start"], r["similarity"]) for r in found if r["doc_id"] == 1] == [(50, 1.0)]


def test_items_shorter_than_a_shingle_are_found_inside_texts(spark):
    items = [(1, "Quite short"), (2, "One two, three four!"), (3, "single"), (4, "five words make a shingle")]
    texts = [(1, f"{prose(9, 1)} quite short {prose(9, 2)}"), (2, "Zero one two three four five"), (3, "short quite"),
             (4, "a single one"), (5, "Here five words make a shingle."), (6, "one two three")]
    found = benchmark_matches(spark.createDataFrame(texts, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["start"], r["n_words"]) for r in found} == {
        (1, 1, 9, 2), (2, 2, 1, 4), (4, 3, 1, 1), (5, 4, 1, 5)}


def test_items_without_an_id_are_found(spark):
    texts = spark.createDataFrame([(1, "so " + prose(30, 6)), (2, prose(30, 7))], "doc_id long, text string")
    items = spark.createDataFrame([(None, prose(30, 6)), (4, None)], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"], r["start"]) for r in benchmark_matches(texts, items).collect()] == [(1, None, 1)]
    assert benchmark_matches(texts.limit(0), items).count() == benchmark_matches(texts, items.limit(0)).count() == 0


def test_every_edited_item_within_the_similarity_is_found(spark):
    items = [(i, prose(20 + i % 50, 3000 + i)) for i in range(300)]
    texts = []
    for i, text in items:
        words = text.split()
        changed = (len(words) - 4) // 9  # n of m shingles changed leave a similarity of (m - n) / (m + n)
        texts.append((i, " ".join([*words[:-changed], *[f"foreign{i}x{j}" for j in range(changed)]]) + " " + prose(30, 5000 + i)))
    found = benchmark_matches(spark.createDataFrame(texts, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i, _ in items}
    assert min(r["similarity"] for r in found) == 0.8


def test_license_rules_need_their_sentences_in_order(spark):
    grant, condition = SENTENCES["mit-grant"], SENTENCES["mit-condition"]
    texts = [(1, f"x\n{grant}\n\n{condition}"), (2, f"{condition}\n{grant}"), (3, "Released under the mit license"), (4, None)]
    found = license_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["licenses"] for r in found} == {1: ["MIT"], 2: [], 3: ["MIT"], 4: []}


def test_license_notices_are_found_wrapped_and_on_one_line(spark):
    want, texts = [], []
    for name, ids in RULES:
        lines = [SENTENCES[i].replace(FREE, "Example Labs, Inc.") for i in ids]  # an invented company
        for width in (20, 72, 10000):
            wrapped = "\n\n".join("\n".join(textwrap.wrap(line, width, initial_indent=" * ", subsequent_indent=" * ",
                                                         break_long_words=False, break_on_hyphens=False)) for line in lines)
            texts += [f"Some title\n{wrapped}\nimport this", f"Some title.\r\n\r\n{wrapped}\n\nMore"]
            want += [([name], ids)] * 2
        if all(line[-1] in ".:;" for line in lines[:-1]):  # a heading needs a line of its own
            texts.append("Some title. " + " ".join(lines) + "\nimport this")
            want.append(([name], ids))
    texts += ["SPDX-License-Identifier: MIT OR Zlib", "This is not Licensed under CC BY 4.0.", "Licensed under\n\nCC BY 4.0.",
              "SPDX-License-Identifier:\n\nMIT"]
    want += [([], [])] * 4
    found = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r["licenses"], r["sentence_ids"]) for r in sorted(found)] == want


def test_personal_data_and_revealing_terms(spark):
    # Invented people, addresses and numbers.
    texts = [(i, f"{prose(20, i)} écrit: Zorblatt uses z@mail.example, {prose(20, i + 50)}") for i in range(4)]
    texts += [(i, prose(40, i)) for i in range(4, 60)]
    texts += [(90, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1; 4111 1111 1111 1111; +1 (555) 010-9999; 4111111111111112"), (91, None)]
    found = personal_data(spark.createDataFrame(texts, "doc_id long, text string"))
    spans = {r["doc_id"]: r["s"] for r in found.select("doc_id", span_list(F.col("spans")).alias("s")).collect()}
    assert spans[90] == "email:0:5,email:5:11,ip:12:19,ip:20:27,card:39:58,phone:60:77" and spans[91] == "" == spans[30]
    at = texts[0][1].index("Zorblatt")
    assert f"term:{at}:{at + 8}" in spans[0]
    clean = spark.createDataFrame(texts, "doc_id long, text string").join(found, "doc_id").select(
        "doc_id", sanitised(F.col("text"), F.col("spans")).alias("t"))
    assert re.search(r"\[term\] .*\[email\], ", clean.where("doc_id = 0").first()["t"])


def test_terms_reveal_an_address_that_occurs_once(spark):
    # An invented person and address.
    text = f"Zorblatt wrote this. {prose(100, 1)} Ask zorblatt@mail.example or ZORBLATT."
    texts = [(0, text), (1, text), (2, text)] + [(i, prose(200, i)) for i in range(3, 60)]
    found = personal_data(spark.createDataFrame(texts, "doc_id long, text string"))
    spans = {r["doc_id"]: r["s"].split(",") for r in found.select("doc_id", span_list(F.col("spans")).alias("s")).collect()}
    last, address = text.index("ZORBLATT"), text.index("zorblatt@")
    assert spans[0] == spans[1] == spans[2] and spans[3] == [""] and len(spans) == 60
    assert {"term:0:8", f"term:{last}:{last + 8}", f"email:{address}:{address + 21}"} <= set(spans[0])
    assert sum(span.startswith("term") for span in spans[0]) == 6  # also "wrote", "this", "Ask" and "or", but no common word
    alone = personal_data(spark.createDataFrame(texts[:1], "doc_id long, text string")).first()
    assert len(alone["spans"]) == 1


def test_edited_token_counts_equal_a_full_count():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        pieces = _pieces(file.read())
    generator = random.Random(5)
    parts = ["a", " ", "  ", "\n", "'", "'s", "ll", "9", "!", "é", " word", "."]
    for _ in range(300):
        text = "".join(generator.choices(parts, k=generator.randint(0, 400)))
        chars, tokens = _tree(text, pieces)
        for _ in range(3):
            start = generator.randint(0, len(text) + 1)
            text, _ = _edit(text, chars, tokens, start, start + generator.randint(0, 90), "".join(generator.choices(parts, k=4)), pieces)
            assert (chars, tokens)[0][1] == len(text) and tokens[1] == _tree(text, pieces)[1][1]


def test_an_edit_inside_a_long_insertion_encodes_a_few_runs():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        pieces = _pieces(file.read())
    text = "a short start"
    chars, tokens = _tree(text, pieces)
    text, _ = _edit(text, chars, tokens, 7, 7, " more words" * 9000, pieces)
    generator = random.Random(6)
    for _ in range(40):
        start = generator.randint(0, len(text))
        text, encoded = _edit(text, chars, tokens, start, start + 1, generator.choice(["x", " one two", ""]), pieces)
        assert encoded < 2500 and chars[1] == len(text)
    assert tokens[1] == _tree(text, pieces)[1][1]
