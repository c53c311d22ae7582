"""Models, the airport ranking, approximate aggregates, samples and profile laws."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.operators import network, profile, reports, sampling
from tarmac.plans import models


@pytest.fixture(scope="module")
def flights(spark, sf001):
    return spark.read.parquet(f"{sf001}/ontime_flights.parquet")


def test_classifier_beats_the_prior(spark, flights):
    folder = tempfile.mkdtemp(prefix="tarmac-model-")
    fitted = models.late_arrival_classifier(spark, flights, folder)
    m = fitted.metrics
    assert m["auc"] > 0.5
    assert m["log_loss"] < m["baseline_log_loss"]
    preds = fitted.predictions
    test_ids = models.model_frame(flights).filter(F.col("year") == 2020).count()
    assert preds.count() == test_ids == preds.select("flight_id").distinct().count()
    assert preds.filter((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    assert os.path.isdir(os.path.join(folder, "model"))


def test_counted_flights_give_the_same_model_as_single_ones(spark):
    # Made-up flights for the test: three carriers with different shares of late ones.
    late = (F.pmod("id", F.lit(10)) < F.pmod("id", F.lit(3)) * 2 + 1).cast("double")
    train = spark.range(60000).select(F.col("id").alias("flight_id"), F.concat(F.lit("C"), F.pmod("id", F.lit(3))).alias("carrier"), late.alias("label_late"))
    counted = models._fit_late(train, (["carrier"], [], [], 0.05))
    assert counted.stages[-1].getOrDefault("weightCol") == "weight"
    plain = LogisticRegression(featuresCol="features", labelCol="label_late", maxIter=100, regParam=0.05)
    single = Pipeline(stages=[*models._feature_stages(["carrier"], [], []), plain]).fit(train)
    chances = lambda model: {r.carrier: r.probability[1] for r in model.transform(train.dropDuplicates(["carrier"])).collect()}
    assert chances(counted) == pytest.approx(chances(single), abs=1e-5)


def test_regression_halves_the_error(spark, flights):
    fitted = models.arrival_delay_regression(spark, flights, tempfile.mkdtemp(prefix="tarmac-model-"))
    assert fitted.metrics["rmse"] < 0.5 * fitted.metrics["baseline_rmse"]


def _rank_by_numpy(pdf, damping=0.85):
    nodes = sorted(set(pdf.origin_airport_id.dropna()) | set(pdf.dest_airport_id.dropna()))
    index = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    late = pdf[(pdf.arr_delay >= 15) & pdf.origin_airport_id.notna() & pdf.dest_airport_id.notna()]
    for o, d in zip(late.origin_airport_id, late.dest_airport_id):
        w[index[o], index[d]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        has = out > 0
        flow += (s[has, None] * w[has] / out[has, None]).sum(axis=0)
        s_new = (1 - damping) / n + damping * (flow + s[~has].sum() / n)
        if np.abs(s_new - s).sum() < 1e-15:
            s = s_new
            break
        s = s_new
    return dict(zip(nodes, s))


def test_ripple_rank_matches_power_iteration(spark, sf0001):
    pdf = pd.read_parquet(f"{sf0001}/ontime_flights.parquet")
    want = _rank_by_numpy(pdf)
    got = {r["airport_id"]: r["score"] for r in network.ripple_rank(spark.read.parquet(f"{sf0001}/ontime_flights.parquet")).collect()}
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for a, s in want.items():
        assert got[a] == pytest.approx(s, rel=1e-6, abs=1e-10)


def test_approximate_aggregates_within_bounds(spark, flights):
    exact = flights.groupBy(F.regexp_replace("op_unique_carrier", r"^[\x00-\x20]+|[\x00-\x20]+$", "").alias("carrier")).agg(
        F.count_distinct("origin_airport_id").alias("o"), F.count_distinct("dest_airport_id").alias("d")
    )
    approx = reports.approx_airports_per_carrier(flights)
    rows = approx.join(exact, "carrier").collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        for est, true in ((r["origins"], r["o"]), (r["dests"], r["d"])):
            assert abs(est - true) <= (5 if true < 100 else 0.05 * true)
    q = reports.approx_delay_quantiles_by_carrier(flights).collect()
    pdf = flights.select(F.regexp_replace("op_unique_carrier", r"^[\x00-\x20]+|[\x00-\x20]+$", "").alias("carrier"), "dep_delay").toPandas()
    for r in q:
        values = np.sort(pdf[(pdf.carrier == r["carrier"]) & pdf.dep_delay.notna()].dep_delay.to_numpy())
        n = len(values)
        assert r["flights"] == n
        for name, qq in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = np.nonzero(values == r[name])[0] + 1
            assert np.any(np.abs(ranks - qq * n) <= 0.01 * n + 1), (r["carrier"], name)


def test_sample_is_reproducible_and_drawn_from_input(spark, sf0001):
    a = jobs.sample_flights(spark, sf0001).collect()
    b = jobs.sample_flights(spark, sf0001).collect()
    assert a == b and len(a) == 8
    attributed = jobs.attributed(spark, sf0001).select(*sampling.SAMPLE_COLUMNS)
    assert attributed.join(spark.createDataFrame(a, attributed.schema), sampling.SAMPLE_COLUMNS, "left_semi").count() >= 1
    other = sampling.sample_rows(jobs.attributed(spark, sf0001), 8, 1, sampling.SAMPLE_COLUMNS).collect()
    assert other != a
    everything = sampling.sample_rows(attributed, 10**6, 0).count()
    assert everything == attributed.count()


def test_preview_is_first_rows_by_id(spark, sf0001):
    got = [tuple(r) for r in jobs.preview_rows(spark, sf0001).collect()]
    pdf = pd.read_parquet(f"{sf0001}/ontime_flights.parquet")
    pdf = pdf[pdf.carrier_delay.notna()].sort_values(["flight_id", "loaded_at"]).head(5)
    assert [r[0] for r in got] == list(pdf.flight_id)


def test_profile_laws(spark, odd):
    attributed = jobs.attributed(spark, odd)
    prof = {r["column_name"]: r for r in profile.column_profile(attributed).collect()}
    fill = {r["column_name"]: r for r in profile.fill_factor(attributed).collect()}
    assert set(prof) == set(fill) == set(attributed.columns)
    for name in prof:
        assert prof[name]["null_pct"] + fill[name]["fill_pct"] == pytest.approx(100.0)
    assert sorted(r["position"] for r in fill.values()) == list(range(1, len(fill) + 1))
    shape = jobs.table_shape(spark, odd).first()
    assert shape["column_count"] == 47 and shape["row_count"] == attributed.count()


def test_shares_total_one_hundred(spark, sf001):
    total = jobs.flight_share_by_carrier(spark, sf001).agg(F.sum("share_pct")).first()[0]
    assert total == pytest.approx(100.0)
    share = jobs.mean_delay_share(spark, sf001).agg(F.sum("share_pct")).first()[0]
    assert share == pytest.approx(100.0)


def test_matrix_and_heatmap_agree_with_grid(spark, sf001):
    grid = {(r["state"], r["carrier"]): r["mean_delay"] for r in jobs.state_carrier_grid(spark, sf001).collect()}
    matrix = jobs.state_carrier_matrix(spark, sf001)
    codes = matrix.columns[1:]
    for row in matrix.collect():
        for i, code in enumerate(codes, start=1):
            assert row[i] == grid[(row["state"], code)]
    heat = jobs.heatmap_slice(spark, sf001)
    assert heat.count() == min(50, matrix.count())
    assert all(": " in c for c in heat.columns[1:])


def test_ripple_rank_by_carrier_matches_power_iteration(spark, sf0001):
    pdf = pd.read_parquet(f"{sf0001}/ontime_flights.parquet")
    pdf["carrier"] = pdf.op_unique_carrier.str.strip("".join(chr(c) for c in range(33)))
    got = {}
    for r in network.ripple_rank_by_carrier(spark.read.parquet(f"{sf0001}/ontime_flights.parquet")).collect():
        got.setdefault(r["carrier"], {})[r["airport_id"]] = r["score"]
    assert set(got) == set(pdf.carrier)
    for carrier in sorted(got)[:5]:
        want = _rank_by_numpy(pdf[pdf.carrier == carrier])
        assert set(got[carrier]) == set(want)
        assert sum(got[carrier].values()) == pytest.approx(1.0, abs=1e-9)
        for a, s in want.items():
            assert got[carrier][a] == pytest.approx(s, rel=1e-6, abs=1e-10)
