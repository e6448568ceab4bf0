"""Chat formatting with the cheapest repair of turns whose roles are out of order.

The legal orders of roles form an automaton.  Every turn moves it by one step: the turn is
merged into the last one, follows it (under a new role, if need be), or has an empty turn
put before it.  Dynamic programming over the automaton's states finds the cheapest steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sellerlake.llm.text import BATCH_ROWS
from sellerlake.session import run_folder

#: Roles that may follow each role; the empty one stands before the first turn.
NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, RELABEL, INSERT = 1, 2, 3
#: Conversations of more turns are repaired by several tasks.
LONG = 4096


def _steps(role: str | None) -> dict[tuple[str, str], tuple[int, str]]:
    """For each pair of states that a turn of ``role`` can join: the least cost, and what is written before its text."""
    found: dict = {}

    def offer(last: str, to: str, cost: int, head: str) -> None:
        cost += RELABEL * (role != to)
        if (last, to) not in found or cost < found[last, to][0]:
            found[last, to] = (cost, head)

    for last, following in NEXT.items():
        if last:
            offer(last, last, MERGE, "")
        for to in following:
            offer(last, to, 0, f"<|{to}|>\n")
            for then in NEXT[to]:
                offer(last, then, INSERT, f"<|{to}|>\n\n<|{then}|>\n")
    return found


STEPS = {role: _steps(role) for role in (*NEXT, None)}


def _advance(costs: dict[str, int], role: str | None) -> dict[str, tuple[int, str]]:
    """Least cost of each state after one more turn, and the state before it."""
    new: dict = {}
    for (last, to), (cost, _) in STEPS.get(role, STEPS[None]).items():
        if last in costs and (to not in new or costs[last] + cost < new[to][0]):
            new[to] = (costs[last] + cost, last)
    return new


def repair(roles: list[str | None], begin: str = "", end: str | None = None) -> tuple[int, list[str]]:
    """Least cost from state ``begin`` to ``end`` (null: any), and what to write before each turn's text."""
    costs, back = {begin: 0}, []
    for role in roles:
        back.append(_advance(costs, role))
        costs = {state: cost for state, (cost, _) in back[-1].items()}
    state = min(costs, key=costs.get) if end is None else end
    total, heads = costs[state], []
    for role, before in zip(reversed(roles), reversed(back)):
        last = before[state][1]
        heads.append(STEPS.get(role, STEPS[None])[last, state][1])
        state = last
    return total, heads[::-1]


def render(turns: list[tuple[str | None, str]], begin: str = "", end: str | None = None) -> tuple[int, str]:
    """Cost of the repair and the repaired turns as one text."""
    cost, heads = repair([role for role, _ in turns], begin, end)
    return cost, "".join(f"{head}{text}\n" for head, (_, text) in zip(heads, turns))


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(partition, conversation) and its turns, in a sorted partition whose first two columns hold those."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
    return ((key, (row[2:] for row in turns)) for key, turns in groupby(rows, key=lambda row: row[:2]))


def _edges(batches: Iterator[pa.RecordBatch], conv_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Least cost between all states for a partition's first and last conversation, which may reach into others."""
    kept = []
    for key, turns in _conversations(batches):
        costs = {begin: {begin: 0} for begin in NEXT}
        for (role,) in turns:
            costs = {b: {s: c for s, (c, _) in _advance(ends, role).items()} for b, ends in costs.items()}
        kept = [*kept[:1], (key, [(b, e, c) for b, ends in costs.items() for e, c in ends.items()])]
    for at, ((part, conv), costs) in enumerate(kept):
        begins, ends, values = zip(*costs)
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in (
            (part, pa.int32()), (at, pa.int32()), (conv, conv_type), (begins, pa.list_(pa.string())),
            (ends, pa.list_(pa.string())), (values, pa.list_(pa.int64())))],
            ["part", "at", "conv", "begins", "ends", "costs"])


def _join_edges(edges: list) -> dict[tuple, tuple[str, str, int, int]]:
    """(partition, conversation) to the states at which its share begins and ends, the share's number and the whole cost."""
    plan = {}
    for conv, shares in groupby(sorted(edges, key=lambda e: (e.part, e.at)), key=lambda e: e.conv):
        shares, costs, back = list(shares), {"": 0}, []
        for share in shares:
            new: dict = {}
            for begin, end, cost in zip(share.begins, share.ends, share.costs):
                if begin in costs and costs[begin] + cost < new.get(end, (math.inf,))[0]:
                    new[end] = (costs[begin] + cost, begin)
            back.append(new)
            costs = {state: cost for state, (cost, _) in new.items()}
        end = min(costs, key=costs.get)
        total = costs[end]
        for number in range(len(shares) - 1, -1, -1):
            begin = back[number][end][1]
            plan[shares[number].part, conv] = (begin, end, number, total)
            end = begin
    return plan


def _format_long(turns: DataFrame, schema: str) -> DataFrame:
    """Repair conversations across partitions: turns are dealt by order, and only each partition's two edges meet."""
    order = ["conv", "turn", "role", F.xxhash64("text"), "row"]
    rows = (turns.withColumn("row", F.monotonically_increasing_id())  # lets copies of one turn part
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .select(F.spark_partition_id().alias("part"), "conv", "role", "text").checkpoint())
    conv, conv_type = turns.schema["conv"].dataType.simpleString(), to_arrow_type(turns.schema["conv"].dataType)
    edges = rows.select("part", "conv", "role").mapInArrow(
        lambda batches: _edges(batches, conv_type), f"part int, at int, conv {conv}, begins array<string>, ends array<string>, costs array<bigint>")
    plan = _join_edges(edges.collect())  # two rows a partition

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, share in _conversations(batches):
            begin, end, number, whole = plan.get(key, ("", None, 0, None))
            cost, chat = render(list(share), begin, end)
            yield _chats(pa.array(key[1:], conv_type), [number], [cost if whole is None else whole], [chat])

    return rows.mapInArrow(write, schema)


def _chats(convs: pa.Array, parts: list[int], costs: list[int], chats: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [convs, pa.array(parts, pa.int32()), pa.array(costs, pa.int64()), pa.array(chats, pa.string())],
        ["conv", "part", "cost", "chat"])


def format_chats(turns: DataFrame, long: int = LONG) -> DataFrame:
    """(conv_id, part, cost, chat) of the conversations in ``turns`` (conv_id, turn, role, text, ...).

    The chat starts with a system or user turn, and user and assistant turns alternate.  Each
    turn is written as ``<|role|>``, a line break, its text and a line break.  ``cost`` is the
    least one of the repair: 1 for a merge, 2 for a new role, 3 for an empty turn put in; of
    repairs that cost the same, any may be taken.

    Turns are ordered by number, null first, then by role and text.  Repeated rows are turns
    of their own, which merge.  Role names are trimmed and lower-cased; a null or unknown role
    gets a new one.  A null text is empty, and null is a conversation like any other.

    A conversation of up to ``long`` turns has one row, part 0.  A longer one may have several, each
    with the whole cost; its chat is their texts joined in the order of ``part``.
    """
    spark = turns.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    turns = turns.select(F.col("conv_id").alias("conv"), "turn", F.lower(F.trim("role")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    # Stored, so that its size is known when the joins are planned: it is broadcast only if small.
    stored = run_folder(spark, "long-conversations")
    turns.groupBy("conv").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > long).select("conv").write.parquet(stored)
    many = spark.read.parquet(stored)
    same = turns["conv"].eqNullSafe(many["conv"])
    schema = f"conv {turns.schema['conv'].dataType.simpleString()}, part int, cost bigint, chat string"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [render([(t["role"], t["text"]) for t in row.as_py()]) for row in batch.column(1)]
            yield _chats(batch.column(0), [0] * len(found), [c for c, _ in found], [c for _, c in found])

    row = F.struct("turn", "role", F.xxhash64("text").alias("tie"), "text")
    chats = (turns.join(many, same, "left_anti").groupBy("conv").agg(F.sort_array(F.collect_list(row)).alias("turns"))
             .mapInArrow(write, schema))
    if not many.isEmpty():
        chats = chats.unionByName(_format_long(turns.join(many, same, "left_semi"), schema))
    return chats.withColumnRenamed("conv", "conv_id")
