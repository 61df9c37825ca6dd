"""Periodic runs against a search of every period, on texts that the test makes up."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from salesmart.llm.periodic import Words, collapse_runs, fragments
from salesmart.llm.textblocks import blocks


def all_runs(words):
    """Every maximal stretch with every period, shortest period first."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(12, 2 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((s, q, n) for (s, n), q in found.items())


def made_up_texts():
    rng = random.Random(21)
    texts = [None, "", " \n", "a", "a " * 11, "a " * 12, "x y " * 6, "Ab ab " * 9, "a\tb\x0bc\r\n" * 200 + "a b"]
    for size in [3, 7, 8, 9, 15, 16, 17, 40, 64, 100, 333]:
        for alphabet in ["ab", "abcdefghij"]:
            unit = rng.choices(alphabet, k=size)
            head, tail = rng.choices(alphabet, k=rng.randint(0, 50)), rng.choices(alphabet, k=rng.randint(0, 50))
            texts.append(" ".join(head + unit * rng.randint(2, 5) + unit[:rng.randint(0, size)] + tail))
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 300))) for _ in range(30)]
    return texts + texts[-3:]


def check(spark, texts):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "c d " * 20, "x", "y"), (None, "c d " * 20, "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, period string")
    found = collapse_runs(docs).collect()
    assert len(found) == len(rows)
    given = dict((r[0], r[1]) for r in rows)
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", given[r.doc_id] or "")
        runs = all_runs(words)
        assert [(x.start, x.period, x.length) for x in r.runs or []] == runs
        gone = {i for s, q, n in runs for i in range(s + q, s + n)}
        assert r.text == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r.n_words, r.n_removed) == (len(words), len(gone))


def test_runs_match_a_search_of_every_period(spark):
    check(spark, made_up_texts())


def test_runs_that_cross_tiles_are_stitched(spark, monkeypatch):
    # Functions of an imported module reach the workers by name, so a copy of the module's code takes the small tile.
    import types

    from salesmart.llm import periodic
    source = open(periodic.__file__).read().replace("TILE_PAIRS = 1 << 17", "TILE_PAIRS = 64")
    small = types.ModuleType("__main__")
    exec(compile(source, "small_tiles", "exec"), small.__dict__)
    monkeypatch.setitem(globals(), "collapse_runs", small.collapse_runs)
    check(spark, made_up_texts()[4:40])


def test_a_text_longer_than_a_block_is_one_text(spark):
    unit = " ".join(f"w{i}" for i in range(90_000))
    [row] = collapse_runs(spark.createDataFrame([(1, f"start {unit} {unit} end")], "doc_id long, text string")).collect()
    assert [tuple(x) for x in row.runs] == [(1, 180_000, 90_000)]
    assert row.text == f"start {unit} end"


def test_texts_that_end_just_after_a_boundary():
    for n in range(100, 600):
        block, = blocks(pa.array([" ".join(f"w{i}" for i in range(n // 2)) + " " + " ".join(f"w{i}" for i in range(n - n // 2))]))
        found = {(int(q), int(start), int(stop)) for part in fragments(Words(block)) for _, q, start, stop in zip(*part)}
        assert {(q, min(a for p, a, _ in found if p == q), max(b for p, _, b in found if p == q)) for q, _, _ in found} == {
            (n // 2, 0, n // 2)}


def test_an_empty_table_gives_an_empty_result(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).filter(F.col("doc_id") > 0).count() == 0
