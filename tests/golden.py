"""A small hand-made CRM with one lead per funnel rule, and its expected report.

All names, tags and field texts below are made up for the test. The week is
2024-01-15 to 2024-01-21 (run date 2024-01-24); pipeline 1 has five stages
whose ids and sorts, read as text, are both out of order.
"""

from __future__ import annotations

import datetime as dt

from leadflow.config import FunnelParams
from leadflow.sources.schemas import LEAD_CHANGES, LEADS, STAGES, STATUS_CHANGES
from leadflow.sources.tables import CrmTables

PARAMS = FunnelParams(pipeline_id=1, lost_label="Closed lost", excluded_tags=("landing", "website"))
RUN_DATE = "2024-01-24"
WEEK = dt.date(2024, 1, 15)


def t(day: int, hh: int = 0, mm: int = 0, ss: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hh, mm, ss)


def cf(reason: str) -> str:
    """A JSON array of 26 strings "x" and then the reason: piece 54 is the reason."""
    return "[" + '"x",' * 26 + f'"{reason}"]'


STAGE_ROWS = [
    (1, "30", "10", "New"), (1, "10", "20", "Contacted"), (1, "20", "100", "Offer"),
    (1, "142", "10000", "Won"), (1, "143", "11000", "Lost"),
    (2, "90", "10", "Other new"), (2, "142", "10000", "Other won"), (2, "143", "11000", "Other lost"),
]

_SPECIAL = {2: ("landing", 2), 5: ("landing,website", 1), 11: ("website", 1), 15: ("", 2),
            21: ("landing,website", 1)}
LEAD_ROWS = [(i, f"L{i}", _SPECIAL.get(i, ("", 1))[0], _SPECIAL.get(i, ("", 1))[1])
             for i in range(1, 23) if i != 6]

# (id, pipeline, status, created, updated, custom_fields)
EDITS = [
    (1, 1, "30", t(15), t(15), ""), (1, 1, "20", t(15), t(21, 23, 59, 59), ""), (1, 1, "142", t(15), t(22), ""),
    (2, 1, "20", t(16, 8), t(16, 10), ""), (2, 1, "10", t(16, 8), t(16, 10), ""),
    (3, 1, "20", t(16, 8), t(16, 9), ""), (3, 1, "30", t(16, 8), t(17, 9), ""),
    (4, 1, "10", t(17, 8), t(17, 9), ""), (4, 1, "143", t(17, 8), t(18, 9), cf("price")),
    (4, 1, "143", t(17, 8), t(19, 9), cf("timing")), (4, 1, "143", t(17, 8), t(20, 9), cf("timing")),
    (5, 1, "30", t(16, 8), t(16, 9), ""), (5, 1, "143", t(16, 8), t(17, 9), cf("price")),
    (6, 1, "30", t(16, 8), t(16, 9), ""),
    (7, 1, "142", t(16, 8), t(16, 9), ""),
    (8, 1, "10", t(16, 8), t(16, 9), ""), (8, 1, "90", t(16, 8), t(17, 9), ""),
    (9, 1, "30", t(16, 8), t(16, 9), ""), (9, 1, "999", t(16, 8), t(17, 9), ""),
    (10, 2, "142", t(16, 8), t(16, 9), ""),
    (11, 1, "20", t(14, 23, 59, 59), t(16, 9), ""),
]

# (id, pipeline, old, new, created, updated, custom_fields)
MOVES = [
    (11, 1, "30", "20", t(14, 23, 59, 59), t(16, 9), ""),
    (12, 1, "30", "20", t(2, 8), t(16, 9), ""), (12, 1, "20", "10", t(2, 8), t(17, 9), ""),
    (12, 1, "10", "20", t(2, 8), t(18, 9), ""),
    (13, 1, "20", "30", t(2, 8), t(16, 9), ""),
    (14, 1, "143", "10", t(2, 8), t(16, 9), ""),
    (15, 1, "90", "10", t(2, 8), t(16, 9), ""),
    (16, 1, "10", "143", t(2, 8), t(16, 9), "{}"),
    (17, 1, "30", "20", t(2, 8), t(16, 9), ""), (17, 1, "30", "10", t(2, 8), t(18, 9), ""),
    (18, 1, "30", "10", t(15), t(16, 9), ""),
    (19, 1, "143", "999", t(2, 8), t(16, 9), ""),
    (20, 1, "30", "10", t(2, 8), t(16, 9), ""), (20, 1, "30", "20", t(2, 8), t(16, 9), ""),
    (21, 1, "30", "20", t(2, 8), t(16, 9), ""), (21, 1, "20", "143", t(2, 8), t(17, 9), cf("price")),
    (22, 1, "20", "143", t(2, 8), t(21, 23, 59, 59), cf("rival")),
]


def tables(spark) -> CrmTables:
    epoch = dt.datetime(1970, 1, 1)
    edits = [(str(i), str(p), s, str(int((u - epoch).total_seconds())), u, c, "logged", f, u)
             for i, p, s, c, u, f in EDITS]
    moves = [(str(i), str(p), o, n, u, c, "logged", f, u) for i, p, o, n, c, u, f in MOVES]
    return CrmTables(
        lead_changes=spark.createDataFrame(edits, LEAD_CHANGES),
        status_changes=spark.createDataFrame(moves, STATUS_CHANGES),
        stages=spark.createDataFrame(STAGE_ROWS, STAGES),
        leads=spark.createDataFrame(LEAD_ROWS, LEADS),
    )


_NAMES = {s: n for p, s, _, n in STAGE_ROWS if p == 1}
_CREATED = {i: c for i, _, _, c, _, _ in EDITS} | {i: c for i, _, _, _, c, _, _ in MOVES}

# (branch, lead, anchor, updated, stages, lead name, tags, loss reason)
EXPECTED = [
    ("A", 1, "20", t(21, 23, 59, 59), ["30", "10", "20"], "L1", "", ""),
    ("A", 2, "20", t(16, 10), ["30", "10", "20"], "L2", "landing", ""),
    ("A", 3, "30", t(17, 9), ["30"], "L3", "", ""),
    ("A", 4, "10", t(17, 9), ["30", "10"], "L4", "", ""),
    ("A", 6, "30", t(16, 9), ["30"], "", "", ""),
    ("A", 7, "142", t(16, 9), ["30", "10", "20", "142"], "L7", "", ""),
    ("A", 9, "30", t(16, 9), ["30"], "L9", "", ""),
    ("B", 4, "143", t(18, 9), ["143"], "L4", "", "price"),
    ("B", 4, "143", t(20, 9), ["143"], "L4", "", "timing"),
    ("C", 11, "30", t(16, 9), ["10", "20"], "L11", "", ""),
    ("C", 12, "30", t(16, 9), ["10", "20"], "L12", "", ""),
    ("C", 12, "10", t(18, 9), ["20"], "L12", "", ""),
    ("C", 14, "143", t(16, 9), ["30", "10"], "L14", "", ""),
    ("C", 15, "90", t(16, 9), ["30", "10"], "", "", ""),
    ("C", 17, "30", t(18, 9), ["10"], "L17", "", ""),
    ("C", 20, "30", t(16, 9), ["10", "20"], "L20", "", ""),
    ("D", 16, "143", t(16, 9), ["143"], "L16", "", ""),
    ("D", 22, "143", t(21, 23, 59, 59), ["143"], "L22", "", "rival"),
]


def expected_rows(branches: str = "ABCD") -> list[tuple]:
    """Expected report rows (13 columns) of the given branches."""
    out = []
    for branch, lead, anchor, updated, stages, name, tags, reason in EXPECTED:
        if branch not in branches:
            continue
        custom = ""
        if branch in "BD":
            custom = {("B", "price"): cf("price"), ("B", "timing"): cf("timing"),
                      ("D", "rival"): cf("rival"), ("D", ""): "{}"}[(branch, reason)]
        for stage in stages:
            out.append((anchor, lead, 1, updated, _CREATED[lead], int(stage),
                        "Closed lost" if branch in "BD" else _NAMES[stage], name, tags, custom,
                        "down_funnel" if branch in "AB" else "up_funnel", reason, WEEK))
    return out
