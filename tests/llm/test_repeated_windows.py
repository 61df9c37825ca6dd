"""Removal of repeated passages against a search of every window, on texts that the test makes up."""

import random
import re

from salesmart.llm.repeated_windows import without_repeated_windows


def expected(rows):
    seen, words = {}, [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    order = [float("inf") if r[0] is None else r[0] for r in rows]
    for doc, w in zip(order, words):
        for i in range(len(w) - 12):
            seen[tuple(w[i:i + 13])] = min(doc, seen.get(tuple(w[i:i + 13]), doc))
    out = []
    for (doc_id, *_), doc, w in zip(rows, order, words):
        gone = {k for i in range(len(w) - 12) if seen[tuple(w[i:i + 13])] < doc for k in range(i, i + 13)}
        out.append((str(doc_id), len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def test_removed_words_match_a_search_of_every_window(spark):
    rng = random.Random(22)

    def made_up(n, vocabulary=400):
        return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]

    passages = [made_up(n) for n in (13, 14, 20, 60, 200)]
    texts = [made_up(rng.randint(0, 120)) for _ in range(30)]
    for i in range(60):
        passage = list(passages[i % 5])
        if i % 3 == 0:  # a near copy
            passage[rng.randrange(len(passage))] = "edited"
        texts.append(made_up(rng.randint(0, 30)) + passage + made_up(rng.randint(0, 30)))
    texts += [passages[3] * 3, ["same"] * 40, ["same"] * 25, made_up(300, 2), made_up(300, 2)]
    joined = [rng.choice([" ", "\n", " \t"]).join(t) for t in texts] + [None, "", " \x0b", "one two"]
    ids = rng.sample(range(-50, 1000), len(joined))
    rows = [(i, t, "x", "y", "z") for i, t in zip(ids, joined)]
    rows += rows[40:43] + [(None, joined[50], "", "", ""), (None, joined[50], "", "", ""), (rows[45][0], joined[60], "", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, doc string, spans string").repartition(5)
    found = sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in without_repeated_windows(docs).collect())
    assert found == expected(rows)
    assert sum(r[2] for r in found) > 2000


def test_a_text_longer_than_a_block_is_compared_whole(spark):
    long = [f"w{i}" for i in range(200_000)]
    rows = [(1, " ".join(long)), (2, " ".join(["new", *long[150_000:150_020], "end"]))]
    found = {r.doc_id: r for r in without_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_removed, found[2].n_removed, found[2].text) == (0, 20, "new end")


def test_an_empty_table_gives_an_empty_result(spark):
    assert without_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0
