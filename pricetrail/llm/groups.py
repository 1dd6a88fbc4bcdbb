"""Facts about groups of rows brought back to each row, whatever share of them one group holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this share of all rows is joined by broadcast; there can't be more of them than its inverse.
LARGE_SHARE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, key: str | list[str], size: str = "group_size") -> DataFrame:
    """`rows` with the columns of their group's one row in `groups`, which says in `size` how many rows it has.

    Rows of large groups stay where they are, as those groups' few facts go to every task. Only the others are
    dealt out by key. Both tables are read twice, so pass stored ones. Rows whose key is null get no group.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) > F.lit(total * LARGE_SHARE)
    few = F.broadcast(groups.where(large))
    near = rows.join(few, key)
    far = rows.join(F.broadcast(groups.where(large).select(key)), key, "left_anti").join(groups.where(~large), key)
    return near.unionByName(far)
