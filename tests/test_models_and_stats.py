"""Reports whose result is checked by a brute-force or tolerance rule."""

import collections

import numpy as np
from pyspark.sql import functions as F

from leadflow.plans import history, leads, moves
from leadflow.sources.tables import load_table
from support import data_dir


def test_absorption_matches_a_linear_solve(spark):
    loc = data_dir("sf0.01")
    got = {r["status_id"]: r for r in moves.stage_absorption_probabilities(spark, loc).collect()}
    sc = load_table(spark, loc, "status_changes").where("pipeline_id = '4410021'")
    stages = [r[0] for r in load_table(spark, loc, "stages").where("id = 4410021").select("status_id").collect()]
    mv = {tuple(r) for r in sc.select("id", "pipeline_id", "old_status_id", "status_id", "updated_at_dt").collect()}
    c = collections.Counter((o, n) for _, _, o, n, _ in mv
                            if o in stages and n in stages and o != n and o not in ("142", "143"))
    trans = [s for s in stages if s not in ("142", "143")]
    ix = {s: i for i, s in enumerate(trans)}
    q = np.zeros((len(trans), len(trans)))
    b = np.zeros(len(trans))
    out = collections.Counter()
    for (o, n), k in c.items():
        out[o] += k
    for (o, n), k in c.items():
        if n == "142":
            b[ix[o]] += k / out[o]
        elif n in ix:
            q[ix[o], ix[n]] += k / out[o]
    p_win = np.linalg.solve(np.eye(len(trans)) - q, b)
    for s in trans:
        assert got[s]["moves_out"] == out[s]
        assert abs(got[s]["p_win"] - p_win[ix[s]]) < 1e-9
        assert abs(got[s]["p_win"] + got[s]["p_lost"] - 1.0) < 1e-9 or out[s] == 0


def test_quantiles_within_tolerance(spark):
    loc = data_dir("sf0.01")
    q = {r["pipeline_id"]: r for r in history.approx_days_to_win_quantiles(spark, loc).collect()}
    days = history.time_to_win(spark, loc).where(F.col("days_to_win").isNotNull())
    for pipeline, vals in days.groupBy("pipeline_id").agg(F.collect_list("days_to_win").alias("v")).collect():
        v = np.sort(np.array(vals))
        n = len(v)
        assert q[pipeline]["n"] == n
        for p, name in ((0.5, "p50"), (0.9, "p90")):
            x = q[pipeline][name]
            ok_rank = (v <= x).sum() >= (p - 0.01) * n and (v < x).sum() <= (p + 0.01) * n
            exact = v[max(int(np.ceil(p * n)) - 1, 0)]
            assert ok_rank or abs(x - exact) <= 0.05 * abs(exact)


def test_sample_size_and_values(spark):
    loc = data_dir("sf0.01")
    sample = leads.stratified_lead_sample(spark, loc)
    per = {r[0]: r[1] for r in sample.groupBy("pipeline_id").count().collect()}
    uniq = load_table(spark, loc, "leads").distinct()
    sizes = {r[0]: r[1] for r in uniq.groupBy("pipeline_id").count().collect()}
    assert per == {p: min(100, n) for p, n in sizes.items()}
    assert sample.select("id").distinct().count() == sample.count()
    assert sample.exceptAll(uniq.select(*sample.columns)).count() == 0
    again = leads.stratified_lead_sample(spark, loc)
    assert sorted(r[0] for r in again.collect()) == sorted(r[0] for r in sample.collect())


def test_loss_risk_beats_the_base_rate(spark):
    from leadflow.plans.models import lead_features, loss_risk_model
    loc = data_dir("sf0.01")
    feats = lead_features(spark, loc)
    base = feats.where(F.to_date("created_ts") <= F.lit("2024-01-31").cast("date")).agg(F.avg("label")).collect()[0][0]
    scored = loss_risk_model(spark, loc).join(feats.select("id", "label"), "id")
    r = scored.agg(F.avg((F.col("p_lost") - F.col("label")) ** 2).alias("model"),
                   F.avg((F.lit(base) - F.col("label")) ** 2).alias("base"),
                   F.min("p_lost").alias("lo"), F.max("p_lost").alias("hi"), F.count(F.lit(1)).alias("n")).collect()[0]
    february = feats.where(F.to_date("created_ts") >= F.lit("2024-02-01").cast("date")).count()
    assert r["n"] == february > 0
    assert 0.0 <= r["lo"] and r["hi"] <= 1.0
    assert r["model"] <= r["base"]


def test_approx_distinct_leads_within_tolerance(spark):
    loc = data_dir("sf0.1")
    got = history.approx_distinct_leads_by_stage(spark, loc)
    log = load_table(spark, loc, "lead_changes")
    exact = log.groupBy(F.trunc(F.to_date("updated_at_dt"), "week").alias("week_start"), "pipeline_id", "status_id") \
        .agg(F.countDistinct("id").alias("exact"))
    both = exact.join(got, ["week_start", "pipeline_id", "status_id"], "full_outer").collect()
    assert all(r["exact"] is not None and r["approx_leads"] is not None for r in both)
    errs = [abs(r["approx_leads"] - r["exact"]) / r["exact"] for r in both]
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert max(errs) <= 0.15
    assert all(r["approx_leads"] == 1 for r in both if r["exact"] == 1)
