"""Relational building blocks shared by the jobs.

``first_per_key`` picks one row per key under a total order with a grouped
``min``/``max`` over a struct instead of a ranking window: the aggregate combines
partially on the map side, so a key holding a third of all rows is reduced inside
each task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]],
                  nulls_last: bool = True) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order`` = [(column, "asc"|"desc"), ...].

    All directions must agree.  Nulls in an order column sort last (or first with
    ``nulls_last=False``); remaining columns break ties, so the pick is deterministic.
    """
    directions = {d for _, d in order}
    if len(directions) != 1:
        raise ValueError("first_per_key needs one direction for all order columns")
    descending = directions == {"desc"}
    order_cols = [c for c, _ in order]
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    fields: list[Column] = []
    for i, c in enumerate(order_cols):
        # For min(), False sorts before True; for max(), True wins.  Pick the flag so
        # non-null values come first when nulls go last.
        null_first_flag = F.col(c).isNull() if not descending else F.col(c).isNotNull()
        flag = null_first_flag if nulls_last else ~null_first_flag
        fields.extend([flag.alias(f"_n{i}"), F.col(c).alias(f"_v{i}")])
    fields.extend(F.col(c).alias(c) for c in rest)
    picker = F.max if descending else F.min
    picked = df.groupBy(*keys).agg(picker(F.struct(*fields)).alias("_pick"))
    out = [F.col(k) for k in keys]
    out += [F.col(f"_pick._v{i}").alias(c) for i, c in enumerate(order_cols)]
    out += [F.col(f"_pick.{c}").alias(c) for c in rest]
    return picked.select(*out).select(*df.columns)


def joined_sorted(values: Column | str, sep: str, distinct: bool = False) -> Column:
    """Aggregate: the group's non-null values sorted and joined by ``sep``; null for an all-null group."""
    v = F.col(values) if isinstance(values, str) else values
    collected = F.collect_set(v) if distinct else F.collect_list(v)
    return F.when(F.size(collected) > 0, F.array_join(F.array_sort(collected), sep))


def union_all_by_name(frames: Sequence[DataFrame], allow_missing: bool = True) -> DataFrame:
    """Union by column name; columns missing from a frame are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def null_safe_sum(c: Column | str, cast: str | None = None) -> Column:
    """Sum that gives 0 for an all-null group."""
    col = F.col(c) if isinstance(c, str) else c
    total = F.sum(col)
    zero = F.lit(0) if cast is None else F.lit(0).cast(cast)
    return F.coalesce(total, zero) if cast is None else F.coalesce(total.cast(cast), zero)


def rows_of_keys(df: DataFrame, key: str, keys: DataFrame, bits: int = 24) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the one-column ``keys``, and a few others.

    Each key sets one of ``2 ** bits`` bits, and every task gets the words of this table, of
    which there are ``2 ** (bits - 6)`` at most, whatever the number of keys.  Rows are thus
    dropped in the scan's own stage, before any shuffle.  The exact join comes later; this only
    spares it rows, fewer of them the more keys there are.
    """
    def slot(c: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(c), 64 - bits)

    def bit(c: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), slot(c).bitwiseAND(63).cast("int"))

    wanted = F.col(keys.columns[0])
    words = keys.groupBy(F.shiftright(slot(wanted), 6).alias("_word")).agg(F.bit_or(bit(wanted)).alias("_bits"))
    same = (F.shiftright(slot(df[key]), 6) == words["_word"]) & (bit(df[key]).bitwiseAND(words["_bits"]) != 0)
    return df.join(F.broadcast(words), same, "left_semi")
