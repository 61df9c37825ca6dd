"""Collocations against counts of every phrase, on texts that the test makes up."""

import random
import re
from collections import Counter, defaultdict

from salesmart.llm.collocations import collocations


def expected(rows, best):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, n in totals.items():
        f = counts[lang]
        wanted = {p: a for p, a in f.items() if len(p) > 1 and a >= 100}
        inner = {p[i:j] for p, a in wanted.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in wanted.items():
            if p not in inner:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(23)
    common = ["the", "of", "Öl", "ñu", " x", "a", "b", "A|b"]
    fixed = ["new YORK", "once upon a time", "by and large", "of the", "一 二", "a a a", "one, two", "up\tto"]
    rows = []
    for i in range(700):
        parts = [rng.choice([rng.choice(common), rng.choice(fixed), f"rare{rng.randrange(5000)}"]) + rng.choice([" "] * 8 + [". ", "\n", ",", "\r\n", " ! "])
                 for _ in range(rng.randint(0, 60))]
        rows.append(("".join(parts), rng.choice(["en", "en", "a language with a long name", None]), "x", "y", 1))
    return rows + [(None, "en", "", "", 0), ("", None, "", "", 0), (None, "xx", "", "", 0)] + rows[:3]


def found(docs, best):
    return sorted((r.lang, r["rank"], r.phrase, r.a, r.l, r.r, r.n, r.score) for r in collocations(docs, best).collect())


def test_phrases_match_counts_of_every_phrase(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string, w1 string, words string, n long").repartition(3)
    for best in (2000, 7):
        want = [r for r in expected(rows, best) if r[0] != "xx"]
        assert len(want) > 15
        assert found(docs, best) == want


def test_an_empty_table_gives_an_empty_result(spark):
    assert found(spark.createDataFrame([], "text string, lang string"), 5) == []
