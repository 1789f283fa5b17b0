"""The anomaly model and the distributed helpers it rests on, checked against brute force.

- exact quantiles equal NumPy's linear interpolation, also when a group must be narrowed;
- the bucketed lag and numbering equal a plain window over the whole group;
- a hand-built tree scores as the path-length formula says;
- a fitted forest flags about the contamination share, ranks planted outliers lowest, and gives
  the same scores after repartitioning and after a save and load;
- saved models are reused only when all three exist with the current version.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wardscreen.functions.exprs import nulls_last_bucket, time_bucket
from wardscreen.functions.ordering import lag_in_order, number_in_order
from wardscreen.functions.quantiles import exact_quantiles
from wardscreen.operators import models as m
from wardscreen.operators.forest import Forest, average_path_length, grow_trees


def test_forest_scores_equal_a_walk_in_bounded_memory():
    rng = np.random.default_rng(7)
    pool = rng.normal(size=(2_000, 3)).round(2)
    trees = dict(grow_trees(pool, range(50), 256, 50, seed=1))
    nodes = [(t, i, *(n[k][i].item() for k in ("feature", "split", "left", "right", "value")))
             for t, n in trees.items() for i in range(len(n["value"]))]
    x = rng.normal(size=(50_000, 3)).round(2)
    x[:2] = [[np.nan, 0, 0], [np.inf, -np.inf, 0]]
    x[2] = trees[0]["split"][0]

    def walk(row, n, node=0):
        while n["feature"][node] >= 0:
            node = n["left" if row[n["feature"][node]] <= n["split"][node] else "right"][node]
        return n["value"][node]

    forest = Forest.from_nodes(nodes, 256)
    tracemalloc.start()
    got = forest.raw_scores(x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    paths = np.array([np.mean([walk(row, n) for n in trees.values()]) for row in x[:200]])
    assert np.allclose(got[:200], -2 ** (-paths / average_path_length([256])[0]), rtol=1e-12)
    assert peak < 20_000_000


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = [("big", float(v)) for v in rng.normal(size=3000).round(2)]       # many ties after rounding
    rows += [("small", float(v)) for v in [5.0, 1.0, 3.0]]
    rows += [("one", 2.5), ("nulls", None), ("nulls", float("nan")), ("nulls", 4.0), ("small", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.08, 0.25, 0.5, 0.75, 1.0]
    got = {(r.g, r.prob): (r.quantile, r.n) for r in
           exact_quantiles(df, ["g"], "v", probs, local_limit=50, buckets=8).collect()}
    for g in ["big", "small", "one", "nulls"]:
        vals = np.array([v for k, v in rows if k == g and v is not None and not math.isnan(v)])
        for p in probs:
            q, n = got[(g, p)]
            assert n == len(vals)
            assert q == pytest.approx(float(np.percentile(vals, p * 100)), abs=1e-12)


def _t(i: int | None):
    return None if i is None else dt.datetime(2150, 1, 1) + dt.timedelta(minutes=37 * i)


def test_bucketed_lag_and_numbering_equal_plain_windows(spark):
    rng = np.random.default_rng(3)
    rows = []
    seq = 0
    for patient, n in [(1, 400), (2, 3), (3, 1)]:             # one patient holds most rows
        for _ in range(n):
            seq += 1
            minute = None if rng.random() < 0.1 else int(rng.integers(0, 300))   # untimed rows and ties
            rows.append((patient, seq, _t(minute), None if rng.random() < 0.2 else float(rng.integers(0, 9))))
    df = spark.createDataFrame(rows, "p long, seq long, t timestamp_ntz, v double")
    order = [F.col("t"), F.col("seq")]
    plain = Window.partitionBy("p").orderBy(F.col("t").asc_nulls_last(), "seq")
    expected = df.select("seq", F.lag("v").over(plain).alias("prev_v"), F.row_number().over(plain).alias("n"))

    lagged = lag_in_order(df, ["p"], order, ["v"], bucket=nulls_last_bucket("t", "seq", tie_width=16))
    numbered = number_in_order(df, ["p"], order, bucket=nulls_last_bucket("t", "seq", tie_width=16), name="n")
    got = lagged.join(numbered.select("seq", "n"), "seq").select("seq", "prev_v", "n")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))

    by_hour = lag_in_order(df.where("t IS NOT NULL"), ["p"], [F.col("t"), F.col("seq")], ["v"],
                           bucket=time_bucket("t"))
    plain_timed = df.where("t IS NOT NULL").select(
        "seq", F.lag("v").over(Window.partitionBy("p").orderBy("t", "seq")).alias("prev_v"))
    assert sorted(map(tuple, by_hour.select("seq", "prev_v").collect())) == \
        sorted(map(tuple, plain_timed.collect()))


def test_hand_built_tree_scores_by_formula():
    # One tree over sample size 4: root splits feature 0 at 0.5; left is a leaf of 3 rows at
    # depth 1, right a leaf of 1 row at depth 1.
    c = average_path_length
    left_value = 1 + float(c([3])[0])
    nodes = [(0, 0, 0, 0.5, 1, 2, 0.0), (0, 1, -1, 0.0, 0, 0, left_value), (0, 2, -1, 0.0, 0, 0, 1.0)]
    forest = Forest.from_nodes(nodes, sample_size=4)
    x = np.array([[0.1, 9.0], [0.9, -9.0], [0.5, 0.0]])
    denom = float(c([4])[0])
    expected = [-2 ** (-left_value / denom), -2 ** (-1.0 / denom), -2 ** (-left_value / denom)]
    assert forest.raw_scores(x) == pytest.approx(expected)
    assert float(c([256])[0]) == pytest.approx(10.244770, abs=1e-5)


def _training_sets(spark, n: int = 1500, outliers: int = 10):
    """Made-up training matrices: a normal cloud per domain plus a few far-away rows."""
    rng = np.random.default_rng(11)

    def rows(width, keys_of):
        x = rng.normal(size=(n, width))
        x[:outliers] = 12.0 + rng.normal(size=(outliers, width))
        x[n - 30:, width - 1] = np.nan                                       # missing values imputed
        return [(*keys_of(i), *[None if np.isnan(v) else float(v) for v in x[i]]) for i in range(n)]

    base = dt.datetime(2150, 1, 1)
    v_feats = m.DOMAIN_FEATURES["vital_signs"]
    p_feats = m.DOMAIN_FEATURES["prescriptions"]
    t_feats = m.DOMAIN_FEATURES["transfers"]
    vit = spark.createDataFrame(
        rows(len(v_feats), lambda i: (i, i, i, base + dt.timedelta(minutes=i))),
        "subject_id long, hadm_id long, stay_id long, charttime timestamp_ntz, "
        + ", ".join(f"{f} double" for f in v_feats))
    pre = spark.createDataFrame(
        rows(len(p_feats), lambda i: (i, i, (base + dt.timedelta(days=i)).date())),
        "subject_id long, hadm_id long, day date, " + ", ".join(f"{f} double" for f in p_feats))
    tra = spark.createDataFrame(
        rows(len(t_feats), lambda i: (i, i)), "subject_id long, hadm_id long, " + ", ".join(f"{f} double" for f in t_feats))
    return {"vital_signs": vit, "prescriptions": pre, "transfers": tra}


@pytest.fixture(scope="module")
def fitted(spark):
    sets = _training_sets(spark)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    models = m.fit_models(sets, trees=50, staging=os.path.join(folder, "staging"))
    return sets, models, folder


def _training_scores(sets, models):
    parts = [m.training_matrix(d, df) for d, df in sets.items()]
    matrix = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return m.label_scores(m.score_matrix(matrix, models, ["entity_key"]), models)


def test_forest_flags_contamination_share_and_outliers(fitted):
    sets, models, _ = fitted
    scores = _training_scores(sets, models)
    for d in m.DOMAINS:
        rows = scores.where(F.col("domain") == d).orderBy("score").collect()
        flagged = sum(r.label == -1 for r in rows) / len(rows)
        assert abs(flagged - m.CONTAMINATION) < 0.01
        lowest = {r.entity_key.split("|")[0] for r in rows[:10]}
        assert lowest == {str(i) for i in range(10)}
        assert all(-1.0 <= r.raw_score < 0 for r in rows)


def test_scores_survive_repartition_and_save_load(spark, fitted):
    sets, models, folder = fitted
    before = {(r.domain, r.entity_key): r.score for r in _training_scores(sets, models).collect()}
    shuffled = {d: df.repartition(7) for d, df in sets.items()}
    m.save_models(spark, models, os.path.join(folder, "saved"))
    loaded = m.load_models(spark, os.path.join(folder, "saved"))
    after = {(r.domain, r.entity_key): r.score for r in _training_scores(shuffled, loaded).collect()}
    assert before.keys() == after.keys()
    assert all(before[k] == pytest.approx(after[k], abs=1e-12) for k in before)
    # Refitting on another partitioning grows the same trees; split points can move in the last
    # bits because the scaling statistics are sums taken in partition order.
    refit = m.fit_models(shuffled, trees=50)
    for d in m.DOMAINS:
        shape = [(t, i, f, lft, rgt, n) for t, i, f, _, lft, rgt, n, _ in refit[d].nodes]
        assert shape == [(t, i, f, lft, rgt, n) for t, i, f, _, lft, rgt, n, _ in models[d].nodes]
        assert np.allclose([x[3] for x in refit[d].nodes], [x[3] for x in models[d].nodes], rtol=1e-9, atol=1e-9)
        assert refit[d].offset == pytest.approx(models[d].offset, abs=1e-9)


def test_model_reuse_statuses(spark, fitted):
    sets, _, _ = fitted
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def status(version):
        return m.load_or_fit(spark, folder, lambda: sets, version=version, trees=20)[1]

    assert status("v1") == "trained"
    assert status("v1") == "loaded"
    assert status("v2") == "trained"
    assert status("v2") == "loaded"


def test_a_save_broken_off_midway_is_never_loaded(spark, fitted, monkeypatch):
    _, models, _ = fitted
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def save(breaks_off: bool):
        real, calls = spark.createDataFrame, []

        def create(rows, schema):
            calls.append(schema)
            if breaks_off and len(calls) == 3:
                raise OSError("made-up failure while the nodes are written")
            return real(rows, schema)

        with monkeypatch.context() as patch:
            patch.setattr(spark, "createDataFrame", create)
            m.save_models(spark, models, folder)

    with pytest.raises(OSError):
        save(breaks_off=True)
    assert m.published_fit(spark, folder) is None
    save(breaks_off=False)
    before = m.published_fit(spark, folder)
    with pytest.raises(OSError):
        save(breaks_off=True)
    assert m.published_fit(spark, folder) == before
    assert m.load_models(spark, folder) == models


def test_scoring_counts_route_changes_as_the_fit_did(spark, fitted):
    from dataclasses import replace

    base = dt.datetime(2150, 1, 1)
    # Made-up orders of one drug whose route changes twice.
    orders = spark.createDataFrame(
        [(1, 1, i, base + dt.timedelta(hours=i), "d", "5", route) for i, route in enumerate(["IV", "PO", "IV"])],
        "subject_id long, hadm_id long, pharmacy_id long, starttime timestamp_ntz, drug string, dose_val_rx string, "
        "route string")
    column = m.MATRIX_COLUMNS[m.DOMAIN_FEATURES["prescriptions"].index("route_change_count")]
    for counted, expected in [(True, 2.0), (False, 0.0)]:
        models = {"prescriptions": replace(fitted[1]["prescriptions"], count_route_changes=counted)}
        assert m.scoring_matrix(None, orders, None, models).first()[column] == expected


def test_empty_training_set_fails(spark):
    sets = _training_sets(spark, n=100, outliers=1)
    sets["transfers"] = sets["transfers"].limit(0)
    with pytest.raises(ValueError):
        m.fit_models(sets, trees=5)


def test_category_scores_keep_patients_without_data(spark):
    patients = spark.createDataFrame([(1,), (2,)], "subject_id long")
    scores = spark.createDataFrame([(1, "vital_signs", -0.2), (1, "vital_signs", 0.1), (1, "transfers", 0.3)],
                                   "patient_id long, domain string, score double")
    got = {(r.patient_id, r.domain): (r.mean_score, r.scored_rows)
           for r in m.category_scores(patients, scores).collect()}
    assert got[(1, "vital_signs")] == (pytest.approx(-0.05), 2)
    assert got[(1, "prescriptions")] == (None, 0)
    assert got[(2, "transfers")] == (None, 0)
    assert len(got) == 6


def test_api_report_and_feed_with_fitted_models(spark, fitted):
    from wardscreen import api

    _, models, _ = fitted
    base = dt.datetime(2150, 1, 1)
    # Made-up patient inputs: patient 1 has every domain, patient 2 only vitals, patient 3 nothing.
    vitals = spark.createDataFrame([(1, 1, base, 130.0, 85.0, 120.0, 80.0, 90.0), (2, 2, None, 70.0, 98.0, 118.0, 75.0, 88.0)],
                                   "patient_id long, row_seq long, charttime timestamp_ntz, heart_rate double, "
                                   "spo2 double, systolic_bp double, diastolic_bp double, mean_bp double")
    orders = spark.createDataFrame([(1, 1, 1, base, None, "d", "5", "mg", "IV")],
                                   "subject_id long, hadm_id long, pharmacy_id long, starttime timestamp_ntz, "
                                   "stoptime timestamp_ntz, drug string, dose_val_rx string, dose_unit_rx string, "
                                   "route string")
    moves = spark.createDataFrame([(1, 1, 1, "admit", "MICU", base, base + dt.timedelta(hours=3))],
                                  "subject_id long, hadm_id long, transfer_id long, eventtype string, "
                                  "careunit string, intime timestamp_ntz, outtime timestamp_ntz")
    patients = spark.createDataFrame([(1,), (2,), (3,)], "subject_id long")
    report = {r.patient_id: r for r in api.patient_report(patients, vitals, orders, moves, models).collect()}
    assert sorted(report) == [1, 2, 3]
    assert report[3].alert_count == 0 and report[3].vital_signs_class == "missing"
    assert report[2].prescriptions_class == "missing" and report[2].vital_signs_score is not None
    rules_only = api.alert_feed(vitals, orders, moves)
    assert [r.rule_id for r in rules_only.orderBy("alert_seq").collect()] == [
        "heart_rate", "spo2", "iv_summary", "icu_passage"]
    with_models = api.alert_feed(vitals, orders, moves, models)
    assert with_models.where("rule_id != 'model'").count() == 4
    assert [a.rule_id for a in report[1].alerts][:4] == ["heart_rate", "spo2", "iv_summary", "icu_passage"]


def test_hash_pool_equals_global_top_k_also_after_retries(spark):
    rows = [(i % 7, i, float(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "a long, b long, v double").withColumn(
        "_h", F.xxhash64(F.lit(42), F.col("a"), F.col("b")))
    expected = df.orderBy("_h", "a", "b").limit(500).select("_h", "a", "b", "v").collect()
    # The right row count, and one a hundred times too large, so that the first threshold
    # lets too few rows through and has to be raised.
    for n in [3000, 300_000]:
        got = m._hash_pool(df, ["a", "b"], [F.col("v")], n, 500)
        assert [tuple(r) for r in got] == [tuple(r) for r in expected]
    assert len(m._hash_pool(df, ["a", "b"], [F.col("v")], 3000, 3000)) == 3000


def test_training_medians_and_scaling_by_brute_force(spark):
    from conftest import sf_dir

    from wardscreen.plans import models as plans

    folder = sf_dir("sf0.01")
    sets = {d: df.toPandas() for d, df in plans.cohort_training_sets(spark, folder).items()}
    medians = {(r.domain, r.feature): r for r in plans.median_imputation(spark, folder).collect()}
    scaling = {(r.domain, r.feature): r for r in plans.standard_scaling(spark, folder).collect()}
    for domain, pdf in sets.items():
        for feature in m.DOMAIN_FEATURES[domain]:
            values = pdf[feature].astype(float).to_numpy()
            present = values[~np.isnan(values)]
            row = medians[(domain, feature)]
            assert row.non_null_rows == len(present)
            if len(present) == 0:
                assert row.median is None and (domain, feature) not in scaling
                continue
            assert row.median == pytest.approx(float(np.median(present)), rel=1e-12, abs=1e-12)
            filled = np.where(np.isnan(values), row.median, values)
            s = scaling[(domain, feature)]
            assert s.mean == pytest.approx(float(filled.mean()), rel=1e-9, abs=1e-9)
            assert s.std == pytest.approx(float(filled.std()), rel=1e-9, abs=1e-9)
            assert s.scale == (1.0 if s.std == 0 else s.std)


def test_range_buckets_equal_plain_windows_with_a_hot_hour(spark):
    rng = np.random.default_rng(9)
    base = dt.datetime(2150, 1, 1, 8)
    rows = []
    for seq in range(2000):
        patient = 1 if seq < 1800 else 2 + seq % 3
        # Most rows of patient 1 fall in one hour, many at the very same second.
        t = base + dt.timedelta(seconds=int(rng.integers(0, 5)) if seq % 2 else int(rng.integers(0, 3600)))
        rows.append((patient, seq, None if seq % 97 == 0 else t, float(rng.integers(0, 9))))
    df = spark.createDataFrame(rows, "p long, seq long, t timestamp_ntz, v double")
    plain = Window.partitionBy("p").orderBy(F.col("t").asc_nulls_last(), "seq")
    expected = df.select("seq", F.lag("v").over(plain).alias("prev_v"), F.row_number().over(plain).alias("n"))
    order = [F.col("t"), F.col("seq")]
    lagged = lag_in_order(df, ["p"], order, ["v"], bucket=None)
    numbered = number_in_order(df, ["p"], order, bucket=None, name="n")
    got = lagged.join(numbered.select("seq", "n"), "seq").select("seq", "prev_v", "n")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
