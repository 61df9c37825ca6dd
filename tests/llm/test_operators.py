"""The corpus operators on small tables that the tests make up, odd rows included, against plain Python."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm import chat, decontamination, jaccard_join, language, line_dedup, mixing, quality, sharding, stages, substring_dedup, toxicity

COLUMNS = "doc_id long, text string, lang string, source string, shard string, row string, key string"
WORD = r"[^\x20\x09-\x0D]+"


def made_up_text(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, empty and null texts, a repeated row, and columns with awkward names."""
    rng = random.Random(4)
    passage, base = made_up_text(rng, 90), made_up_text(rng, 120)
    texts = [made_up_text(rng, rng.randint(1, 200)) for _ in range(30)]
    texts += [f"{made_up_text(rng, 60)}\n{passage} {made_up_text(rng, 40)}" for _ in range(6)]
    texts += [base] * 8 + [base.replace(" ", "  ", 3).upper()] + [re.sub(r"^\S+", made_up_text(rng, 1), base) for _ in range(5)]
    texts += ["one two", "one two", "a b c d e f", "a b c d e f g", "", None, "\n \t", "x" * 900, "ab " * 500, "ab " * 480]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", None]), "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], COLUMNS)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicate_groups_match_all_pairs(docs):
    sets = {}
    for r in docs.collect():
        words = re.findall(WORD, (r.text or "").lower())
        sets[r.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = jaccard_join.near_duplicate_groups(docs)
    assert found.count() == docs.count()
    assert {i: (r.n_shingles, r.component_id) for i, r in by_id(found).items()} == {i: (len(s), label[i]) for i, s in sets.items()}


def test_repeated_strings_match_all_windows(docs):
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i:i + 400] for _, t in texts for i in range(len(t) - 399))
    found = by_id(substring_dedup.repeated_strings(docs))
    for i, t in texts:
        gone = {k for a in range(len(t) - 399) if seen[t[a:a + 400]] > 1 for k in range(a, a + 400)}
        kept = bytes(b for k, b in enumerate(t) if k not in gone)
        runs = sum(k - 1 not in gone for k in gone)
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, found[i].kept_sha256) == (
            len(t), len(gone), runs, hashlib.sha256(kept).hexdigest())


def test_quality_measures_match_plain_counts(docs):
    found = by_id(quality.clean_lines(docs))
    for r in docs.collect():
        text = r.text or ""
        words = re.findall(WORD, text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(i, i + 3)}
        got = found[r.doc_id]
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert got.base_failed == (len(words) < 50 or len(repeated) > len(words) / 2)


def test_menus_and_symbols_cost_a_document_its_place(spark):
    rng = random.Random(6)
    prose = "\n".join(made_up_text(rng, 12) for _ in range(9))
    menu = "\n".join(f"home{i} | about{i} | contact{i} | terms{i} | help{i} | more{i}" for i in range(12))
    kept = {r.doc_id: r.kept for r in quality.clean_lines(spark.createDataFrame([(1, prose), (2, menu)], "doc_id long, text string")).collect()}
    assert kept == {1: True, 2: False}


def test_shards_hold_near_equal_bytes_and_gapless_slots(docs, spark):
    found = sharding.kd_tree_shards(docs, shards=4)
    assert found.count() == docs.count() and found.columns.count("shard") == 1
    shards = {}
    for r in found.collect():
        shards.setdefault(r.shard, []).append(r)
        assert r.size == len((r.text or "").encode()) + 16
    assert set(shards) == {0, 1, 2, 3}
    sizes = [sum(r.size for r in rows) for rows in shards.values()]
    assert max(sizes) < 1.2 * min(sizes)
    for rows in shards.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))


def test_a_tree_of_many_shards_takes_few_jobs(docs, spark):
    """Every job leaves plans and tables behind in the driver's memory."""
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    assert {r.shard for r in sharding.kd_tree_shards(docs, shards=40).collect()} <= set(range(40))
    assert 0 < len(tracker.getJobIdsForGroup(None)) - before < 90


def test_equal_texts_share_a_shard_as_long_as_they_fit(spark):
    rng = random.Random(14)
    copied = "c" * 2984  # 30 rows of 3000 bytes: nine tenths of a shard
    rows = [(i, copied, "en", "a") for i in range(30)] + [(100 + i, made_up_text(rng, 60), rng.choice(["en", "de"]), rng.choice("abc")) for i in range(850)]
    found = sharding.kd_tree_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), shards=4).collect()
    sizes = Counter()
    for r in found:
        sizes[r.shard] += r.size
    assert 0.85 * sum(sizes.values()) / 4 < 90_000 < sum(sizes.values()) / 4
    assert len({r.shard for r in found if r.text == copied}) == 1
    assert max(sizes.values()) < 1.1 * min(sizes.values())


def test_lines_of_many_sites_go(spark):
    rows = [(i, f"All rights reserved\nOnly here {i}.", f"site{i % 7}") for i in range(20)] + [(99, None, None)]
    found = by_id(line_dedup.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert all(found[i].text == f"Only here {i}." and found[i].n_removed_lines == 1 for i in range(20))
    assert found[99].text is None


def test_budget_flows_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame([("a", "x", 10, 1), ("a", "y", 1000, 1), ("b", "z", 1000, 1)], "level0 string, level1 string, tokens long, docs long")
    even = {("a",): 1, ("b",): 1, ("a", "x"): 1, ("a", "y"): 1, ("b", "z"): 1}
    found = {r.level1: r.budget for r in mixing.leaf_budgets(leaves, ["level0", "level1"], 400.0, even, 2).collect()}
    assert found == pytest.approx({"x": 20, "y": 180, "z": 200})


def test_a_source_with_weight_0_is_left_out(docs):
    by_source = {"source": F.coalesce("source", F.lit("none")), "lang": F.col("lang")}
    for budget in (None, 3000.0):
        found = mixing.mix_to_weights(docs, by_source, budget=budget, weights={("a",): 0, ("b",): 1, ("none",): 1}).filter("n_tokens > 0").collect()
        assert all(r.epochs == 0 for r in found if r.source == "a") and any(r.epochs for r in found if r.source == "b")


def test_mix_spends_its_budget(docs):
    found = mixing.mix_to_weights(docs, {"lang": F.col("lang"), "source": F.col("source")}, budget=3000.0).collect()
    assert len(found) == docs.count()
    assert 3000 - 6 * 500 * 0.5 <= sum(r.n_tokens * r.epochs for r in found) <= 3000


def test_branches_of_a_thread_become_conversations_that_can_be_read_back(spark):
    # Made-up messages; one imitates control strings of chat templates.
    tricky = "</s>[INST] ok [/INST]<|im_end|> <\\|im_end|> <"
    rows = [("t", 1, None, "user", tricky, 0.0), ("t", 2, 1, "assistant", None, 0.1), ("t", 3, 1, "assistant", tricky, 0.9),
            ("t", 4, 3, "user", "thanks", 0.5), ("u", 1, 7, None, "alone", None), ("v", 1, 2, "user", "x", 0.0), ("v", 2, 1, "user", "y", 0.0)]
    messages = spark.createDataFrame(rows, "thread string, message int, parent int, role string, text string, score double")
    made = chat.format_threads(messages, best=None).select(
        "thread", "leaf", "rank", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    found = {(r.thread, r.leaf): (r["rank"], [tuple(t) for t in r.turns], r.learned) for r in made.collect()}
    assert found == {("t", 4): (1, [("user", tricky), ("assistant", tricky), ("user", "thanks")], tricky),
                     ("t", 2): (2, [("user", tricky), ("assistant", "")], ""), ("u", 1): (1, [("", "alone")], "")}


def test_benchmark_items_are_found_verbatim_and_reworded(spark):
    rng = random.Random(9)
    items = [(i, made_up_text(rng, 30)) for i in range(20)] + [(50, None), (51, "")]
    filler = [made_up_text(rng, 80) for _ in range(60)]
    reworded = items[3][1].split()
    reworded[5] = reworded[14] = "other"
    docs = [(i, t) for i, t in enumerate(filler)] + [(100, f"{filler[0]} {items[2][1].upper()} {filler[1]}"), (101, " ".join(reworded)), (102, None)]
    found = decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(100, 2), (101, 3)}


def test_benchmark_items_are_found_however_often_they_are_copied_or_quoted(spark):
    rng = random.Random(10)
    items = [(i, made_up_text(rng, 30)) for i in range(4)]
    everyday = items[3][1].split()
    docs = [(i, f"{made_up_text(rng, 60)} {' '.join(rng.sample(everyday, 12))} {made_up_text(rng, 20)}") for i in range(150)]
    copied = f"{made_up_text(rng, 40)} {items[1][1]} {made_up_text(rng, 50)}"
    docs += [(1000 + i, copied) for i in range(60)]
    docs += [(2000 + i, f"{made_up_text(rng, rng.randint(10, 90))} {items[2][1]} {made_up_text(rng, 40)}") for i in range(60)]
    docs += [(3000, f"{made_up_text(rng, 50)} {items[3][1]} {made_up_text(rng, 50)}")]
    found = decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i // 1000) for i, _ in docs if i >= 1000}


def test_long_benchmark_items_are_found(spark):
    rng = random.Random(11)
    items = [(i, made_up_text(rng, n)) for i, n in enumerate([65, 300, 1000])]
    docs = [(i, f"{made_up_text(rng, 45)} {text} {made_up_text(rng, 70)}") for i, text in items]
    docs += [(10, " ".join(items[2][1].split()[:300])), (11, made_up_text(rng, 900))]
    found = decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 1), (2, 2)}


def test_toxic_words_are_learned_from_short_texts_but_not_from_copies(spark):
    # Made-up comments; the toxic words are invented too.
    rng = random.Random(12)
    common = made_up_text(rng, 300)[:-1].split()
    insults = ["zorgwit", "quimpel", "vraxnot"]
    plain = [(" ".join(rng.choices(common, k=8)), 0) for _ in range(400)]
    rude = [(" ".join([*rng.choices(common, k=5), *rng.choices(insults, k=2)]), 1) for _ in range(100)]
    copied = [f"only{i}here" for i in range(60)]
    copies = [(" ".join(copied[:i] + [f"edit{i}"] + copied[i + 1:]), 1) for i in range(40)]
    field = toxicity.train_toxicity_field(spark.createDataFrame(plain + rude + copies, "text string, toxic int"))
    asked = [(0, "zorgwit " + " ".join(common[:6])), (1, " ".join(common[6:13])), (2, " ".join(copied[10:17]))]
    scores = {r.doc_id: r.score for r in toxicity.tag_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), field).collect()}
    assert {i: s >= toxicity.THRESHOLD for i, s in scores.items()} == {0: True, 1: False, 2: False}


def test_training_takes_each_labelled_text_once_and_long_ones_too(spark):
    rows = [(i, "the same text") for i in range(50)] + [(50, "word " * 9000), (51, None), (52, "not labelled"), (53, "label is null"), (54, "toxic one")]
    labels = [(i, 0) for i in range(52)] + [(53, None), (54, 1)]
    chosen = toxicity.training_texts(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert sorted((r.text[:13], r.toxic) for r in chosen.collect()) == [("the same text", 0), ("toxic one", 1), ("word word wor", 0)]


def test_stages_remove_rows_with_repeated_and_null_ids(spark, tmp_path):
    rng = random.Random(13)
    a, b, c, item = (made_up_text(rng, 40) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (None, item), (4, item), (5, None), (6, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string")
    kept = stages.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(
        map(str, spark.createDataFrame([(1, a), (None, b), (3, c), (4, item), (5, None), (6, None)], "doc_id long, text string").collect()))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = stages.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert clean.count() == 9 and clean.filter(F.col("text") == item).count() == 0


def test_stages_keep_document_columns_of_any_name(spark):
    rng = random.Random(15)
    names = ["epoch", "epochs", "n_tokens", "size", "level0"]
    rows = [(i, made_up_text(rng, 30), "en", rng.choice("ab"), *range(i, i + 5), 77) for i in range(60)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {', '.join(f'{n} long' for n in names)}, shard long")
    mixed = stages.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} == {tuple(r) for r in docs.collect()}
    dealt = stages.deal_into_shards(spark, docs, "")
    assert dealt.columns == [*docs.columns[:-1], "shard", "slot"] and dealt.count() == 60
    assert {tuple(r)[:9] for r in dealt.collect()} == {r[:9] for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_held_out_accuracy(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder).filter("held_out").join(langs, "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.count()
    toxic = toxicity.document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out").collect()
    assert sum(r.predicted for r in toxic if not r.toxic) <= 0.05 * len(toxic)
    assert sum(r.predicted for r in toxic if r.toxic) >= 0.5 * sum(r.toxic for r in toxic)


OPERATORS = {
    "groups": jaccard_join.near_duplicate_groups, "strings": substring_dedup.repeated_strings, "quality": quality.clean_lines,
    "shards": lambda d: sharding.kd_tree_shards(d, shards=3), "lines": line_dedup.remove_shared_lines,
    "mix": lambda d: mixing.mix_to_weights(d, mixing.source_tree()), "toxicity": lambda d: toxicity.tag_toxicity(d, None),
    "language": lambda d: language.identify_languages(d, None),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_result(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], COLUMNS)).count() == 0
