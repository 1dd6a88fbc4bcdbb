"""What happens in the course of a series: steady price levels, and cuts that are taken back.

Both need a series' rows in order. A series has at most one trusted price a day, so its rows fit one array,
which Spark gathers with a partial aggregation; the small functions below work on such arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ("outlet_id", "series")
UNITS = 10_000
#: What one more regime costs, in squared currency units.
PENALTY = 0.5
#: Days in which a cut must be taken back.
RECOVERY_DAYS = 28
#: How many series are searched at once.
TOGETHER = 128


def _per_series(prices: DataFrame, find: Callable[[list[np.ndarray], list[np.ndarray]], list[list[tuple]]], columns: str) -> DataFrame:
    """One row per tuple of whole numbers that ``find(days, units)`` gives for a series; ``columns`` names them.

    ``find`` takes several series at once: their dates as days since 1970 and their prices in 1/10000.
    """
    number = F.struct(F.unix_date("obs_date").alias("day"), (F.col("value") * UNITS).cast("long").alias("units"))
    series = prices.groupBy(*SERIES).agg(F.sort_array(F.collect_list(number)).alias("numbers"))
    names = columns.split()
    row_type = pa.struct([(name, pa.int64()) for name in names])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, TOGETHER) for k in range(0, whole.num_rows, TOGETHER)):
                numbers = batch.column("numbers")
                cuts = (numbers.offsets.to_numpy()[1:-1] - numbers.offsets[0].as_py()).tolist()
                day, units = (np.split(numbers.flatten().field(k).to_numpy(), cuts) for k in range(2))
                found = [[dict(zip(names, each)) for each in rows] for rows in find(day, units)]
                columns = [batch.column(c) for c in SERIES]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(row_type))], names=[*SERIES, "found"])

    fields = ", ".join(f"{name}: bigint" for name in names)
    schema = f"outlet_id {series.schema['outlet_id'].dataType.simpleString()}, series string, found array<struct<{fields}>>"
    return series.mapInArrow(search, schema).select(*SERIES, F.inline("found"))


def steady_levels(series: list[np.ndarray], penalty: float = PENALTY) -> list[list[int]]:
    """Where the regimes of each series begin, so that squared deviations from their means plus penalties are least.

    The best split up to each row is built from the best splits up to earlier ones. A beginning that is already
    dearer than the best split up to here, its own penalty left out, can't become part of a better one later.
    All series take each step together.
    """
    size = np.array([len(units) for units in series])
    total, squares, cost = np.zeros((3, len(series), size.max() + 1))
    for k, units in enumerate(series):
        values = (units - units.mean()) / UNITS
        total[k, 1 : size[k] + 1], squares[k, 1 : size[k] + 1] = np.cumsum(values), np.cumsum(values**2)
    begin = np.zeros(cost.shape, np.int64)
    cost[:, 0] = -penalty
    row, open_ = np.arange(len(series)), np.zeros(len(series), np.int64)
    for end in range(1, size.max() + 1):
        spread = squares[row, end] - squares[row, open_] - (total[row, end] - total[row, open_]) ** 2 / (end - open_)
        so_far = cost[row, open_] + np.maximum(spread, 0)
        best = np.full(len(series), np.inf)
        np.minimum.at(best, row, so_far)
        cheapest = np.flatnonzero(so_far == best[row])[::-1]  # the earliest beginning comes last and stays
        cost[:, end], begin[row[cheapest], end] = best + penalty, open_[cheapest]
        keep = (so_far <= cost[row, end] + 1e-9) & (size[row] > end)
        more = np.flatnonzero(size > end)
        row, open_ = np.append(row[keep], more), np.append(open_[keep], np.full(len(more), end))
    found = []
    for k, at in enumerate(size.tolist()):
        starts = []
        while at:
            at = int(begin[k, at])
            starts.append(at)
        found.append(starts[::-1])
    return found


def price_regimes(prices: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Each series' periods of steady price level, split so that the total cost is the least possible."""

    def regimes(days: list[np.ndarray], units: list[np.ndarray]) -> list[list[tuple]]:
        found = []
        for day, all_units, starts in zip(days, units, steady_levels(units, penalty)):
            size, total = np.diff([*starts, len(day)]).tolist(), np.add.reduceat(all_units, starts).tolist()
            last = [*starts[1:], len(day)]
            numbers = zip(size, total, [size[0], *size], [total[0], *total])
            found.append([(no, day[a], day[b - 1], *each) for no, (a, b, each) in enumerate(zip(starts, last, numbers), 1)])
        return found

    rows = _per_series(prices, regimes, "regime_no first last n_obs sum n_before sum_before")
    mean = lambda total, n: F.col(total) / F.lit(UNITS) / F.col(n)
    day = lambda name: F.date_from_unix_date(F.col(name).cast("int"))
    return rows.select(
        *SERIES,
        F.col("regime_no").cast("int"),
        day("first").alias("start_date"),
        day("last").alias("end_date"),
        "n_obs",
        mean("sum", "n_obs").alias("avg_value"),
        F.when(F.col("regime_no") > 1, mean("sum", "n_obs") - mean("sum_before", "n_before")).alias("shift"),
    )


def price_dips(prices: DataFrame, max_days: int = RECOVERY_DAYS) -> DataFrame:
    """Cuts that an outlet took back within ``max_days``; a drop inside a dip belongs to it."""

    def dips(days: np.ndarray, units: np.ndarray) -> list[tuple]:
        found, after = [], 0
        drops = (np.flatnonzero(units[1:] < units[:-1]) + 1).tolist()
        for drop in drops:
            if drop < after:
                continue
            end = int(np.searchsorted(days, days[drop] + max_days, "right"))
            back = np.flatnonzero(units[drop + 1 : end] >= units[drop - 1])
            if len(back):
                after = drop + 1 + int(back[0])
                found.append((days[drop], units[drop - 1], units[drop:after].min(), days[after], units[after]))
        return found

    each = lambda days, units: list(map(dips, days, units))
    rows = _per_series(prices, each, "drop before lowest recovery after")
    day = lambda name: F.date_from_unix_date(F.col(name).cast("int"))
    price = lambda name: (F.col(name) / UNITS).cast(prices.schema["value"].dataType)
    return rows.select(
        *SERIES,
        day("drop").alias("drop_date"),
        price("before").alias("before_value"),
        price("lowest").alias("lowest_value"),
        day("recovery").alias("recovered_date"),
        price("after").alias("recovered_value"),
    )
