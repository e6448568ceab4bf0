"""Mixing sources to target weights by systematic sampling, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.llm.tables import free_name
from sellerlake.session import work_root

WORD = r"[^\x20\x09-\x0D]+"
#: A source's documents of one size are numbered in so many parts, so that no task numbers all copies of a text.
PARTS = 1024


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """(source, source_size, target): how much of the mix each source gives.

    ``sizes`` has (source, source_size).  Sources in code-point order, null last, take the
    weights in turn and share ``share`` times the whole size.  No target passes ``most`` times
    its source's size; what is above goes to the others by weight.  Sources that fill up
    first are those with the smallest limit for their weight, so running sums in that order
    find all that do, and the first that doesn't gives the level.  There is one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    named = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*(F.lit(float(w)) for w in weights))[F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))]
    weighed = sizes.withColumn("weight", turn).withColumn("limit", most * F.col("source_size"))
    filling = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    behind = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = weighed.withColumn("level", left / behind)  # what each weight gets if only the sources before are full
    open_level = F.max(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(open_level * F.col("weight"), F.col("limit")))
    return level.select("source", "source_size", target.alias("target"))


def _offset(source: Column, seed: int) -> Column:
    """A number in [0, 1) that is fixed by source and seed."""
    return F.pmod(F.xxhash64(F.coalesce(source, F.lit("")), source.isNull(), F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))


def mix_sources(docs: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0, seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, size, source_size, target, copies): how often each document is in the mix.

    Every document of a source expects target / source_size copies.  The expected copies are
    added up over the source's documents, ordered by size, plus one random offset; a document
    is taken once for each whole number that the sum passes at it.  Neighbours in that order
    are alike in size, so what is taken stays near the target.

    Sizes are words; a null text has none.  Null is a source of its own.  Reruns agree, and
    repeated rows count as documents of their own, which rows equal in id and size may swap.
    """
    work_root(docs.sparkSession)  # names the checkpoint folder
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.pmod(F.xxhash64(id_col), F.lit(PARTS)).alias("part")).checkpoint()
    # A document's number within its source is what comes before its size, before its part of the size, and in the part.
    counts = sized.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("n"))
    by_size = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    earlier = lambda *by: F.coalesce(F.sum("n").over(Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    by_size = by_size.withColumn("smaller", earlier("source", "size"))
    parts = counts.withColumn("ahead", earlier("source", "size", "part"))
    starts = (parts.join(by_size, same(parts, by_size, "source", "size"))
              .select(parts.source, parts["size"], parts.part, (F.col("smaller") + F.col("ahead")).alias("start")))
    starts = (starts.join(targets, same(starts, targets, "source"))
              .select(starts.source, "size", "part", "start", "source_size", "target"))
    number = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("id"))
    placed = sized.withColumn("number", number)
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    upto = lambda n: F.floor(_offset(placed.source, seed) + rate * n)
    place = F.col("start") + F.col("number")
    return (placed.join(starts, same(placed, starts, "source", "size", "part"))
            .select(placed.id.alias(id_col), placed["size"], "source_size", "target",
                    F.least(upto(place) - upto(place - 1), F.ceil(rate)).alias("copies")))


def take_mix(docs: DataFrame, weights: list[int], id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as ``mix_sources`` takes its document.

    Rows are told apart by a hash of id, source and text, so those without an id or with a
    shared one have a share of their own.  Rows alike in all three share the copies of the first.
    """
    times, row = free_name(docs, "copies"), free_name(docs, "row")
    parts = [F.col(c) for c in (id_col, source_col, text_col)]
    keyed = docs.withColumn(row, F.xxhash64(*parts, *(c.isNull() for c in parts)))
    copies = (mix_sources(keyed, weights, id_col=row, text_col=text_col, source_col=source_col, **options)
              .groupBy(row).agg(F.max("copies").alias(times)).where(F.col(times) > 0))
    return (keyed.join(copies, row).withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times).cast("int"))))
            .select(docs.columns))
