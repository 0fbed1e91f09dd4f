"""Time filters that enable partition pruning.

Spark cannot infer that a partition column is derived from the event time, so both are filtered explicitly.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.times import start_of_utc_day


def _partition_values_at(df: DataFrame, timestamp: datetime) -> dict[str, object]:
    day = start_of_utc_day(timestamp)
    values = {"event_date": day.date(), "event_month": f"{day:%Y_%m}"}
    return {column: value for column, value in values.items() if column in df.columns}


def filter_since(df: DataFrame, start: datetime, time_col: str = "ts") -> DataFrame:
    """Return rows at or after ``start``. There is no upper bound because client clocks can run ahead."""
    predicate = F.col(time_col) >= F.lit(start)
    for column, value in _partition_values_at(df, start).items():
        predicate &= F.col(column) >= F.lit(value)
    return df.filter(predicate)


def before(df: DataFrame, end: datetime, time_col: str = "ts") -> DataFrame:
    """Return rows strictly before ``end``."""
    predicate = F.col(time_col) < F.lit(end)
    for column, value in _partition_values_at(df, end).items():
        predicate &= F.col(column) <= F.lit(value)
    return df.filter(predicate)


def filter_latest_partitions(
    df: DataFrame, is_sufficient: Callable[[DataFrame], bool]
) -> DataFrame:
    """Filter to the latest 2, 8, 32, ... day or month partitions until ``is_sufficient`` holds, else return all rows."""
    for column in ("event_date", "event_month"):
        if column in df.columns:
            matches = (
                re.search(rf"/{column}=([-+\w]+)/", path) for path in df.inputFiles()
            )
            values = sorted(
                {match[1] for match in matches if match},
                key=lambda value: (len(value), value),
            )
            num_partitions = 2
            while num_partitions < len(values):
                if is_sufficient(
                    recent_df := df.filter(F.col(column) >= values[-num_partitions])
                ):
                    return recent_df
                num_partitions *= 4
    return df
