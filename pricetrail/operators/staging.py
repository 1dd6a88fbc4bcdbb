"""Wide source to clean long observations.

A wide source has one row per date and series kind and one numeric column per
measure. Staging keeps the ``level`` rows, turns every measure cell into an
observation ``(keys..., series, obs_date, value)``, drops NULL dates and NULL
or NaN cells, casts values to ``DECIMAL(10,4)`` and removes rows equal in every
column. Conflicting values for one date survive; the grain check reports them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from pricetrail.functions.numeric import PRICE_TYPE
from pricetrail.functions.schema import detect_measures, series_name
from pricetrail.sources.tables import partitions_for

DATE_COLUMN = "date"
KIND_COLUMN = "series_type"
LEVEL_KIND = "level"
CHANGE_KIND = "change"


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def filter_series_kind(wide: DataFrame, column: str | None = KIND_COLUMN, value: str | None = LEVEL_KIND) -> DataFrame:
    """Keep rows whose kind column equals ``value`` exactly.

    Does nothing when no column or value is configured, or when the column is absent.
    """
    if not column or value is None or column not in wide.columns:
        return wide
    return wide.where(_quoted(column) == F.lit(value))


def clean_cell(wide: DataFrame, name: str) -> Column:
    """A measure cell as a price: NaN becomes NULL, then a strict decimal cast."""
    c = _quoted(name)
    if isinstance(wide.schema[name].dataType, (DoubleType, FloatType)):
        c = F.when(~F.isnan(c), c)
    return c.cast(PRICE_TYPE)


def measure_cells(wide: DataFrame, ids: Sequence[str], measures: Sequence[str], date_column: str = DATE_COLUMN) -> DataFrame:
    """The id columns, ``obs_date`` and every measure as a price, the measures named by their place."""
    return wide.select(
        *[_quoted(k).alias(k) for k in ids],
        _quoted(date_column).cast("date").alias("obs_date"),
        *[clean_cell(wide, m).alias(f"_m{i}") for i, m in enumerate(measures)],
    )


def unpivot_measures(cells: DataFrame, ids: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Wide to long: one row per row of :func:`measure_cells` and measure, NULL cells included.

    The series name is the trimmed, lower-cased column name. Rows stay in their partitions, so a following
    window or aggregation can use how the wide rows were dealt out.
    """
    each = [F.struct(F.lit(series_name(m)).alias("series"), F.col(f"_m{i}").alias("value")) for i, m in enumerate(measures)]
    return cells.select(*ids, "obs_date", F.inline(F.array(*each))).select(*ids, "series", "obs_date", "value")


def clean_observations(long: DataFrame) -> DataFrame:
    """Drop observations without a date or value."""
    return long.where(F.col("obs_date").isNotNull() & F.col("value").isNotNull())


#: Neighbouring rows of a source that are dealt out together, as a power of two, and such hands for each partition.
RUN_BITS, HANDS = 10, 32


def without_copies(cells: DataFrame, partitions: int) -> DataFrame:
    """The rows of ``cells`` with all but a few copies of each left out, in bounded memory.

    Rows are dealt out by their place in the source, so each of the ``partitions`` compares an even share of them:
    neither a large file nor a flood of copies of one row can fill a task. At most one copy in each hand is left.
    Spark applies no later filter before this step, so filter a source first where only some of its rows count.
    """
    place = F.shiftright(F.monotonically_increasing_id(), RUN_BITS)
    hand = F.pmod(F.xxhash64(place), F.lit(HANDS * partitions)).alias("_hand")
    return cells.select("*", hand).repartition(partitions, "_hand").distinct().drop("_hand")


def stage_series(
    wide: DataFrame,
    keys: Sequence[str] = (),
    date_column: str = DATE_COLUMN,
    kind_column: str | None = KIND_COLUMN,
    kind_value: str | None = LEVEL_KIND,
    exclude: Sequence[str] = (DATE_COLUMN, KIND_COLUMN),
    measures: Sequence[str] | None = None,
    dedupe: bool = True,
    deal_by: Sequence[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """The staged observations ``(keys..., series, obs_date, value)`` of a wide source.

    ``keys`` are extra grain columns such as an outlet id; they are never measures.
    With ``dedupe`` off, repeated observations are kept (for consumers that are
    insensitive to repeats).

    Repeats are removed from the wide rows first, so a flood of replayed copies
    collapses before it comes to one key's partition. The rest is dealt out by ``deal_by``, by default
    the ``keys``, in partitions that stay the same size however large the source is;
    per-series windows and aggregations work on them as they are. Name more columns
    where a key can hold a large share of all rows.
    """
    keys = list(keys)
    if measures is None:
        measures = detect_measures(wide.schema, [*exclude, *keys])
    kept = filter_series_kind(wide, kind_column, kind_value)
    cells = measure_cells(kept.where(_quoted(date_column).isNotNull()), keys, measures, date_column)
    if dedupe:
        if deal_by or keys:
            partitions = partitions or partitions_for(wide)
            cells = without_copies(cells, partitions).repartition(partitions, *(deal_by or keys))
        else:
            cells = cells.distinct()
    obs = clean_observations(unpivot_measures(cells, keys, measures))
    return obs.distinct() if dedupe else obs
