"""Parameters of the weekly funnel report and the calendar rules it uses."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Values the report is defined with: the main pipeline, the won and lost stage ids
# that every pipeline shares, the label given to loss rows, the sort ceiling above
# which a stage does not count as progress, the 1-based piece of the custom-field
# text (split at double quotes) that holds the loss reason, and the two tags that
# mark leads excluded from the report.
MAIN_PIPELINE = 4410021
WON_STATUS = "142"
LOST_STATUS = "143"
LOST_LABEL = "Закрыто и не реализовано"
MAX_SORT = 10000
REASON_TOKEN = 54
EXCLUDED_TAGS = ("Landing", "Website request")

# First and last Monday of the period the logs cover.
LOG_FIRST_MONDAY = dt.date(2023, 10, 2)
LOG_LAST_MONDAY = dt.date(2024, 3, 25)


@dataclass(frozen=True)
class FunnelParams:
    """Everything the funnel branches depend on besides the tables.

    ``tag_match`` is ``"all"`` (drop a lead only when its tags contain every
    excluded tag) or ``"any"`` (drop it when they contain one of them).
    ``reopen_position`` is the stage position whose backward moves count as
    reopenings; ``None`` means the position of the lost stage in each
    pipeline's own stage list.
    """

    pipeline_id: int | None = MAIN_PIPELINE
    won_status: str = WON_STATUS
    lost_status: str = LOST_STATUS
    lost_label: str = LOST_LABEL
    max_sort: int = MAX_SORT
    reason_token: int = REASON_TOKEN
    excluded_tags: tuple[str, ...] = EXCLUDED_TAGS
    tag_match: str = "all"
    reopen_position: int | None = None

    def __post_init__(self) -> None:
        if self.tag_match not in ("all", "any"):
            raise ValueError(f"tag_match must be 'all' or 'any', not {self.tag_match!r}")

    def with_(self, **changes) -> "FunnelParams":
        return replace(self, **changes)


def to_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def monday_of(day: str | dt.date) -> dt.date:
    d = to_date(day)
    return d - dt.timedelta(days=d.weekday())


def report_week(run_date: str | dt.date) -> tuple[dt.date, dt.date]:
    """Monday and Sunday of the week before the run date's week."""
    w0 = monday_of(run_date) - dt.timedelta(days=7)
    return w0, w0 + dt.timedelta(days=6)


def mondays(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """Every Monday from the week of ``first`` to the week of ``last``."""
    start, end = monday_of(first), monday_of(last)
    out = []
    while start <= end:
        out.append(start)
        start += dt.timedelta(days=7)
    return out
