"""Operators checked against brute-force versions on small rows built here."""

import random

from pyspark.sql import functions as F

from salesmart.operators.ranking import rank_in_order


def test_rank_in_order_equals_a_sort_in_python(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, 0.5, 1.0, 2.0, -3.0]), rnd.choice(["a", "b", "", None])) for i in range(5000)]
    df = spark.createDataFrame(rows, "id int, score double, label string").repartition(13)
    order = [F.col("score").desc_nulls_last(), F.col("label").asc_nulls_first(), F.col("id").asc()]
    got = [(r["rank"], r["id"]) for r in rank_in_order(df, order).collect()]

    def key(row):
        i, score, label = row
        return (score is None, -(score or 0.0), label is not None, label or "", i)

    want = [(n + 1, row[0]) for n, row in enumerate(sorted(rows, key=key))]
    assert sorted(got) == want


def test_rank_in_order_keeps_every_row_and_handles_empty_input(spark):
    df = spark.createDataFrame([(i,) for i in range(100)], "id int").repartition(7)
    ranked = rank_in_order(df, [F.col("id").desc()])
    assert ranked.columns == ["rank", "id"]
    assert sorted((r["rank"], r["id"]) for r in ranked.collect()) == [(n + 1, 99 - n) for n in range(100)]
    empty = rank_in_order(df.filter("id < 0"), [F.col("id")])
    assert empty.count() == 0


def test_classifier_lines_are_either_features_or_rejects(spark):
    import datetime as dt

    from salesmart.plans import seasons as C

    # Classifier input rows made up for the test: known, renamed, unknown,
    # case-variant and null categories, and a null quantity.
    rows = [
        (1, "AW", dt.datetime(2023, 1, 5), 3, "AW", "Bikes"),
        (2, "AW", dt.datetime(2023, 4, 5), 2, "AW", "Clothing"),
        (3, "NW", dt.datetime(2023, 7, 5), None, "NW", "Seafood"),
        (4, "NW", dt.datetime(2023, 10, 5), 1, "NW", "Seasonal Specials"),
        (5, "AC", None, 4, "AC", "bikes"),
        (6, "AC", dt.datetime(2023, 12, 5), 5, "AC", None),
        (7, "AC", None, None, "AC", "Nope"),
    ]
    lines = spark.createDataFrame(rows, "order_id bigint, source string, order_date timestamp_ntz, "
                                        "product_quantity bigint, product_source string, product_category string")
    feats = {(r.order_id, r.season, r.category_code, r.weight) for r in C.season_category_features(lines).collect()}
    assert feats == {(1, 1, 11, 3), (2, 2, 1, 2)}
    rejects = {(r.order_id, r.product_category, r.reason) for r in C.refused_classifier_lines(lines).collect()}
    assert rejects == {(3, "Seafood", "missing_quantity"), (4, "Seasonal Specials", "unknown_category"),
                       (5, "bikes", "unknown_category"), (7, "Nope", "unknown_category")}
