"""The funnel on randomly generated CRMs with odd rows, against the reference SQL."""

import datetime as dt
import random
import tempfile

import pytest

from leadflow.config import FunnelParams
from leadflow.operators.funnel import weekly_funnel
from leadflow.plans import funnel_sql
from leadflow.sources.schemas import LEAD_CHANGES, LEADS, STAGES, STATUS_CHANGES
from leadflow.sources.tables import CrmTables
from support import bag_diff, duck, duck_bag, spark_bag

MAIN, OTHER = 4410021, 4410022
# made-up stage catalog: ids and sorts out of text order, one sort that is not an integer
STAGE_ROWS = [
    (MAIN, "7", "10", "first"), (MAIN, "30", " 20", "second"), (MAIN, "4", "100", "third"),
    (MAIN, "55", "90", "fourth"), (MAIN, "142", "10000", "won"), (MAIN, "143", "11000", "lost"),
    (MAIN, "66", "n/a", "archived"),
    (OTHER, "30", "5", "other first"), (OTHER, "81", "50", "other second"),
    (OTHER, "142", "10000", "other won"), (OTHER, "143", "11000", "other lost"),
]
STATUSES = ["7", "30", "4", "55", "142", "143", "66", "81", "999", ""]
TAGS = ["", "Landing", "Website request", "Landing,Website request", "landing, Website request ", None]
IDS = [str(i) for i in range(1, 26)] + [" 5", "test", "007"]
BASE = dt.datetime(2024, 1, 8)


def _when(rnd):
    return BASE + dt.timedelta(hours=rnd.choice(range(0, 24 * 20, 7)), seconds=rnd.choice([0, 0, 1]))


def _created(rnd):
    return rnd.choice([None, BASE - dt.timedelta(days=30), BASE + dt.timedelta(days=rnd.randrange(0, 14)),
                       dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 14, 23, 59, 59)])


def _custom(rnd):
    return rnd.choice(["", None, "{}", "[" + '"x",' * 26 + '"price"]', "[" + '"x",' * 26 + '"late, \\"quoted\\""]'])


def make_tables(spark, seed: int) -> str:
    rnd = random.Random(seed)
    epoch = dt.datetime(1970, 1, 1)
    leads = []
    for i in range(1, 26):
        if rnd.random() < 0.1:
            continue
        row = (i, f"name {i}", rnd.choice(TAGS), rnd.choice([MAIN, MAIN, OTHER]))
        leads.extend([row] * rnd.choice([1, 1, 2]))
    edits = []
    for _ in range(400):
        u = _when(rnd)
        edits.append((rnd.choice(IDS), rnd.choice([str(MAIN)] * 5 + [str(OTHER)]), rnd.choice(STATUSES),
                      rnd.choice([str(int((u - epoch).total_seconds())), ""]), u, _created(rnd),
                      rnd.choice(["a", "b", None]), _custom(rnd), u + dt.timedelta(minutes=5)))
    moves = []
    for _ in range(300):
        u = _when(rnd)
        moves.append((rnd.choice(IDS), rnd.choice([str(MAIN)] * 5 + [str(OTHER)]),
                      rnd.choice(STATUSES + ["0"]), rnd.choice(STATUSES), u,
                      rnd.choice([BASE - dt.timedelta(days=40), dt.datetime(2024, 1, 14, 23, 59, 59),
                                  dt.datetime(2024, 1, 15)]),
                      rnd.choice(["a", None]), _custom(rnd), u + dt.timedelta(days=rnd.choice([0, 3]))))
    folder = tempfile.mkdtemp(prefix="run-random-", dir="/tmp")
    for name, rows, schema in (("stages", STAGE_ROWS, STAGES), ("leads", leads, LEADS),
                               ("lead_changes", edits, LEAD_CHANGES), ("status_changes", moves, STATUS_CHANGES)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_crm_matches_sql(spark, seed):
    folder = make_tables(spark, seed)
    tables = CrmTables.load(spark, folder)
    con = duck(folder)
    for params, sql in ((FunnelParams(), funnel_sql.WEEKLY_FUNNEL_SQL),
                        (FunnelParams(tag_match="any"), funnel_sql.WEEKLY_FUNNEL_ANY_TAG_SQL),
                        (FunnelParams(pipeline_id=None), funnel_sql.WEEKLY_FUNNEL_ALL_FUNNELS_SQL)):
        got, want = spark_bag(weekly_funnel(tables, "2024-01-24", params)), duck_bag(con, sql)
        assert sum(want.values()) > 0
        assert not bag_diff(got, want), bag_diff(got, want)
