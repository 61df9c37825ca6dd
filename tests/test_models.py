"""Model jobs against brute force, exact solutions and their defining invariants."""

import itertools
import random
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators.copies import expand_with_copy_index
from salesmart.operators.keys import number_written_rows
from salesmart.plans import baskets as B
from salesmart.plans import demand as D
from salesmart.plans import seasons as C
from salesmart.plans import segments as S
from salesmart.session import new_run_dir
from tests.oracle import data_dir


def test_kmeans_partition_is_self_consistent(spark):
    rng = random.Random(7)
    pts = [(str(i), float(rng.choice([1, 5, 20]) + rng.random()), float(rng.choice([10, 300]) * rng.random()))
           for i in range(300)]
    df = spark.createDataFrame(pts, "customer_id string, amountoforders double, totalpurchaseamount double")
    seg = S.segment_customers(df)
    rows = seg.assignments.collect()
    assert len(seg.centres) == 7 and all(m > 0 for m in seg.members)
    assert sum(seg.members) == len(pts)
    for c in range(7):
        members = [(r.amountoforders, r.totalpurchaseamount) for r in rows if r.cluster == c]
        mean = np.mean(members, axis=0)
        assert np.allclose(mean, seg.centres[c], rtol=1e-9)
    centres = np.array(seg.centres)
    for r in rows:
        d = ((centres - np.array([r.amountoforders, r.totalpurchaseamount])) ** 2).sum(axis=1)
        assert d[r.cluster] <= d.min() * (1 + 1e-6) + 1e-12
    assert seg.centres == sorted(seg.centres)


def test_segment_jobs_describe_one_fit(spark):
    source = data_dir("sf0.001")
    members = jobs.segment_customers_job(spark, source).groupBy("cluster").count().collect()
    centres = jobs.segment_centers_job(spark, source).collect()
    assert {(r.cluster, r["count"]) for r in members} == {(r.cluster, r.members) for r in centres}
    scaled = jobs.segment_centers_scaled_job(spark, source).collect()
    assert all(0 <= r.center_amountoforders <= 1 and 0 <= r.center_totalpurchaseamount <= 1 for r in scaled)


def test_regression_is_least_squares(spark):
    source = data_dir("sf0.001")
    preds = jobs.demand_predictions_job(spark, source)
    coefs = {r.term: r.coefficient for r in jobs.demand_regression_job(spark, source).collect()}
    split = D.demand_split(jobs.monthly_product_features_job(spark, source))
    train = split.filter(~F.col("is_test")).collect()
    cols = D.FEATURES
    lo = {c: min(float(r[c]) for r in train) for c in cols}
    hi = {c: max(float(r[c]) for r in train) for c in cols}

    def scale(r, c):
        return 0.0 if hi[c] == lo[c] else (float(r[c]) - lo[c]) / (hi[c] - lo[c])

    x = np.array([[1.0] + [scale(r, c) for c in cols] for r in train])
    y = np.array([float(r.product_quantity) for r in train])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    best = float(((x @ beta - y) ** 2).sum())
    ours = np.array([coefs["intercept"]] + [coefs[c] for c in cols])
    assert float(((x @ ours - y) ** 2).sum()) <= best * (1 + 1e-6) + 1e-9
    p = {(r.product_sk, r.order_month): r.predicted_quantity for r in preds.collect()}
    for r, xi in zip(train, x):
        assert abs(p[(r.product_sk, r.order_month)] - float(xi @ ours)) <= 1e-6 * max(1.0, abs(float(xi @ ours)))
    metrics = jobs.regression_metrics_job(spark, source).first()
    assert metrics.test_rows == preds.filter("is_test").count()


def test_split_does_not_depend_on_partitioning(spark):
    features = jobs.monthly_product_features_job(spark, data_dir("sf0.001"))
    a = {tuple(r) for r in D.demand_split(features.repartition(1)).collect()}
    b = {tuple(r) for r in D.demand_split(features.repartition(7, "order_month")).collect()}
    assert a == b
    n = len(a)
    tests = sum(1 for r in a if r[-1])
    assert abs(tests - 0.2 * n) <= 3 * (0.16 * n) ** 0.5 + 1


def _brute_force_tree(table):
    """Enumerate every depth-two tree over the season thresholds; keep the best root, then children."""
    def weights(seasons):
        out = {}
        for s in seasons:
            for code, w in table.get(s, {}).items():
                out[code] = out.get(code, 0) + w
        return out

    def gini_mass(w):
        t = sum(w.values())
        return Fraction(0) if t == 0 else Fraction(t) - Fraction(sum(v * v for v in w.values()), t)

    def best_split(seasons):
        best = None
        for t in (1.5, 2.5, 3.5):
            left = [s for s in seasons if s <= t]
            right = [s for s in seasons if s > t]
            if left and right:
                gain = gini_mass(weights(seasons)) - gini_mass(weights(left)) - gini_mass(weights(right))
                if gain > 0 and (best is None or gain > best[0]):
                    best = (gain, t, left, right)
        return best

    def leaf(seasons):
        w = weights(seasons)
        return min(w, key=lambda c: (-w[c], c))

    seasons = sorted(table)
    out = {}
    root = best_split(seasons)
    groups = [seasons] if root is None else [root[2], root[3]]
    for g in groups:
        child = best_split(g) if root is not None else None
        for part in ([g] if child is None else [child[2], child[3]]):
            for s in part:
                out[s] = leaf(part)
    return out


def test_tree_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, "AW", "AW", rng.randint(1, 4), rng.choice([1, 2, 11, 12]), rng.randint(1, 9), False)
            for i in range(400)]
    split = spark.createDataFrame(rows, "order_id bigint, source string, product_source string, season int, "
                                        "category_code int, weight bigint, is_test boolean")
    table = {}
    for _, _, _, s, c, w, _ in rows:
        table.setdefault(s, {})[c] = table.get(s, {}).get(c, 0) + w
    tree = C.fit_season_tree(split)
    rules = {r.season: r.predicted_code for r in C.tree_rules(spark, tree, split).collect()}
    assert rules == _brute_force_tree(table)


def test_copy_split_keeps_the_multiset(spark):
    rows = [(1, "a")] * 250 + [(2, "b")] * 3 + [(3, None)]
    df = spark.createDataFrame(rows, "k int, v string")
    expanded = expand_with_copy_index(df, "_copy", chunk=100)
    got = sorted((r.k, r.v, r._copy) for r in expanded.collect())
    assert len(got) == len(rows)
    assert sorted(c for k, _, c in got if k == 1) == list(range(250))


def test_itemsets_match_brute_force(spark):
    rng = random.Random(11)
    items = list("abcdefg")
    baskets = [(i, sorted(set(rng.sample(items, rng.randint(0, 4))))) for i in range(200)]
    df = spark.createDataFrame(baskets, "order_id bigint, items array<string>")
    got = {tuple(r["items"]): r.baskets for r in B.frequent_itemsets(df, 0.05).collect()}
    expected = {}
    for size in range(1, len(items) + 1):
        for combo in itertools.combinations(items, size):
            n = sum(1 for _, b in baskets if set(combo) <= set(b))
            if n >= 0.05 * len(baskets):
                expected[combo] = n
    assert got == expected
    rules = B.association_rules(B.frequent_itemsets(df, 0.05), len(baskets)).collect()
    for r in rules:
        s = expected[tuple(sorted(r.antecedents + r.consequents))]
        assert s * len(baskets) >= expected[tuple(r.antecedents)] * expected[tuple(r.consequents)]


def test_numbering_is_dense_for_any_file_layout(spark):
    df = spark.range(0, 1000).withColumn("v", F.col("id") % 7)
    for parts in (1, 3, 8):
        path = new_run_dir(spark, "test-numbering")
        df.repartition(parts).write.parquet(path)
        keys = sorted(r.sk for r in number_written_rows(spark.read.parquet(path), "sk", start=10).collect())
        assert keys == list(range(11, 1011))


def test_kmeans_with_fewer_distinct_points_than_k(spark):
    pts = [(str(i), float(i % 3), float(10 * (i % 3))) for i in range(30)]
    df = spark.createDataFrame(pts, "customer_id string, amountoforders double, totalpurchaseamount double")
    seg = S.segment_customers(df)
    assert len(seg.centres) == 3 and seg.members == [10, 10, 10]
    assert seg.centres == [(0.0, 0.0), (1.0, 10.0), (2.0, 20.0)]
