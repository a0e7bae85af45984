"""The integer day axis of the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def step_to_date(step: Column, epoch: dt.date) -> Column:
    """Calendar date `step` days after the epoch."""
    return F.date_add(F.lit(epoch), step.cast("int"))


def month_start(date: Column) -> Column:
    """First day of the date's month as text 'yyyy-MM-01'."""
    return F.date_format(date, "yyyy-MM-01")
