"""The model set of a wide source: raw, staging, fact, summary, annual and moves.

``SeriesModels`` holds the lazy plans; ``build`` writes them in dependency order,
reading each written table back so that every later model starts from stored
rows. Each table is replaced in full on every run, so a rerun after a stop
rebuilds everything.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from pricetrail.operators.marts import annual_stats, series_summary, top_moves
from pricetrail.operators.series import series_fact
from pricetrail.operators.staging import stage_series
from pricetrail.sources.tables import partitions_for, table_path, write_keyed_table, write_table

MODEL_NAMES = ("raw", "staging", "fact", "summary", "annual", "moves")


@dataclass
class SeriesModels:
    """Lazy model plans over one wide source.

    ``keys`` are grain columns besides the series name (``outlet_id`` for an outlet
    feed, none for a national source). ``date_column``, ``kind_column`` and
    ``kind_value`` say how the source names its dates and marks its price levels.
    """

    raw: DataFrame
    keys: Sequence[str] = ()
    exclude: Sequence[str] = ("date", "series_type")
    date_column: str = "date"
    kind_column: str | None = "series_type"
    kind_value: str = "level"
    _cache: dict = field(default_factory=dict, repr=False)

    @property
    def key(self) -> list[str]:
        return [*self.keys, "series"]

    @property
    def cells(self) -> DataFrame:
        """The staged observations with repeats, read straight from the source without a shuffle."""
        return self._staged(dedupe=False)

    def _staged(self, dedupe: bool) -> DataFrame:
        return stage_series(
            self.raw, self.keys, self.date_column, self.kind_column, self.kind_value, self.exclude, dedupe=dedupe
        )

    @property
    def staging(self) -> DataFrame:
        if "staging" not in self._cache:
            self._cache["staging"] = self._staged(dedupe=True)
        return self._cache["staging"]

    @property
    def fact(self) -> DataFrame:
        if "fact" not in self._cache:
            self._cache["fact"] = series_fact(self.staging, key=self.key)
        return self._cache["fact"]

    @property
    def summary(self) -> DataFrame:
        if "summary" not in self._cache:
            self._cache["summary"] = series_summary(self.fact, key=self.key)
        return self._cache["summary"]

    @property
    def annual(self) -> DataFrame:
        if "annual" not in self._cache:
            self._cache["annual"] = annual_stats(self.fact, key=self.key)
        return self._cache["annual"]

    @property
    def moves(self) -> DataFrame:
        if "moves" not in self._cache:
            self._cache["moves"] = top_moves(self.fact, key=self.key)
        return self._cache["moves"]

    def store(self, name: str, root: str) -> DataFrame:
        """Write one model under ``root`` and use the stored copy from now on; the fact is stored by its keys."""
        model, path = getattr(self, name), table_path(root, name)
        if name == "fact":
            stored = write_keyed_table(model, path, list(self.keys) or self.key, partitions_for(self.raw))
        else:
            stored = write_table(model, path)
        self._cache[name] = stored
        return stored

    def store_fact(self, root: str) -> DataFrame:
        """Write the fact table, and staging as its projection, from a single pass over the source."""
        fact = self.store("fact", root)
        self._cache["staging"] = write_table(
            fact.select(*self.key[:-1], "series", "obs_date", "value"), table_path(root, "staging")
        )
        return fact

    def build(self, root: str, names: Sequence[str] = MODEL_NAMES) -> DataFrame:
        """Write the chosen models under ``root`` and return ``(model, rows)`` per model."""
        counts = {}
        if "raw" in names:
            self.raw = write_table(self.raw, table_path(root, "raw"))
            self._cache = {}
            counts["raw"] = self.raw.count()
        if "fact" in names or "staging" in names:
            self.store_fact(root)
        for name in ("summary", "annual", "moves"):
            if name in names:
                self.store(name, root)
        for name in names:
            if name != "raw":
                counts[name] = self._cache[name].count()
        rows = [(name, counts[name]) for name in names]
        return self.raw.sparkSession.createDataFrame(rows, "model string, rows bigint")

