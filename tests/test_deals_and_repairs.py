"""Deal reports, the repaired move log and restated weeks on small tables made up for the tests."""

import datetime as dt
import random

import pytest

import golden
from leadflow.operators.funnel import Funnel, Weeks
from leadflow.plans.moves import repair_moves
from leadflow.plans.weekly import restated_leads
from leadflow.sources.schemas import LEAD_CHANGES, STAGES, STATUS_CHANGES
from support import spark_bag

START = dt.datetime(2024, 1, 1)


def at(days: float) -> dt.datetime:
    return START + dt.timedelta(days=days)


def edit(lead, status, edited, created=0.0, pipeline="7", fields=None, captured=None):
    return (lead, pipeline, status, "", at(edited), None if created is None else at(created), None, fields,
            at(edited if captured is None else captured))


def budget(value):
    return '{"fields":[{"id":2,"name":"Бюджет","values":[{"value":%s}]}]}' % value


def test_repaired_moves_of_a_hot_lead_match_brute_force(spark):
    """One lead holds nearly all edits; some share a second, some stages are unknown or unsorted."""
    rnd = random.Random(3)
    sorts = {"a": "10", "b": "20", "c": "30", "d": "n/a"}
    edits, moves = [], []
    for k in range(900):
        lead = "hot" if k % 10 else f"L{k % 7}"
        edits.append(edit(lead, rnd.choice("abcdx"), rnd.randrange(500) / 24))
        if k % 3 == 0:
            e = rnd.choice(edits)
            moves.append((e[0], "7", rnd.choice(["0", "0", "a", "b"]), rnd.choice([e[2], "c"]), e[4], e[5], None, None, e[8]))
    stages = spark.createDataFrame([(7, s, v, s) for s, v in sorts.items()], STAGES)
    got = {tuple(r) for r in repair_moves(spark.createDataFrame(edits, LEAD_CHANGES),
                                          spark.createDataFrame(moves + moves[:9], STATUS_CHANGES), stages).collect()}
    states = {}
    for lead, status, t in [(e[0], e[2], e[4]) for e in edits] + [(m[0], m[3], m[4]) for m in moves]:
        if sorts.get(status, "n/a") != "n/a":
            states.setdefault(lead, {})[t] = max(states.get(lead, {}).get(t, ""), status)
    want = {}
    for lead, _, old, new, t, *_ in moves:
        before = [s for u, s in sorted(states.get(lead, {}).items()) if u < t]
        lost = old == "0" and before and before[-1] != new
        key = (lead, "7", before[-1] if lost else old, new, t)
        want[key] = min(want.get(key, "z"), "restored" if lost else "logged")
    for lead, own in states.items():
        times = sorted(own)
        for before, t in zip(times, times[1:]):
            if own[before] != own[t] and not any(m[0] == lead and m[3] == own[t] and m[4] == t for m in moves):
                want[(lead, "7", own[before], own[t], t)] = "recovered"
    assert got == {(*k, source) for k, source in want.items()}
    assert len({source for source in want.values()}) == 3


def test_restatement_counts_leads_that_late_rows_add_and_remove(spark):
    tables = golden.tables(spark)
    weeks = Weeks.each([golden.WEEK])
    rows = restated_leads(tables, weeks, golden.PARAMS).collect()
    assert rows
    for r in rows:
        assert r.current_leads == r.reported_leads + r.added_leads - r.removed_leads


def test_chosen_weeks_do_not_read_those_between(spark):
    tables = golden.tables(spark)
    far = golden.WEEK - dt.timedelta(days=70)
    funnel = Funnel(tables, golden.PARAMS)
    chosen = funnel.report_rows(Weeks.each([golden.WEEK, far]))
    spanned = funnel.report_rows(Weeks.of(far, golden.WEEK))
    keep = [far, golden.WEEK]
    assert spark_bag(chosen) == spark_bag(spanned.where(spanned.week_start.isin(keep)))
    read = Funnel._week_slice(tables.lead_changes, Weeks.each(keep))
    days = {r[0].date() for r in read.select("updated_at_dt").distinct().collect()}
    assert days and all(any(w <= d < w + dt.timedelta(days=7) for w in keep) for d in days)
