"""Stored tables that change in one step.

A store is a view over a data table.  The data table is divided by load and by part: a day, a
month, or a bucket of keys.  A load writes its rows under an id of its own, where no reader
sees them, and then one change of the view makes them current for the parts that they
replace.  A stop before that change leaves the store as it was, and running the load again
starts from there; a stop after it leaves the new store.  Rows of earlier loads stay in the
data table, so a query that has begun still finds them, until ``drop_old_loads``.

One writer at a time may load into a store; any number may read it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROPERTY = "sellerlake.store"
LOAD = "_load"


def quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def text_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def rebalanced(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` shuffled by its partition columns with the rebalance hint.

    Written partitioned, every task would otherwise open one file per partition value
    it holds (tasks times days of small files).  Rebalancing lets AQE pack small days
    together and split a huge day into advisory-sized files.
    """
    return df.hint("rebalance", *columns) if columns else df


class Load(NamedTuple):
    """Rows written under one id, and the parts (as text, None for null) that they fall into."""

    id: str
    parts: list[str | None]


class Store:
    """A stored table by name, made at its first load if it is missing.

    ``part`` names the column whose values are replaced as a whole; without one the store is a
    single part.  With ``formula``, SQL over the row's columns, the part column is worked out
    from each row and not shown.  ``also_by`` are further columns that divide the files, for
    readers that filter by them.  An existing store keeps the division that it was made with.
    """

    def __init__(self, spark: SparkSession, name: str, part: str | None = None, formula: str | None = None,
                 also_by: Sequence[str] = ()):
        self.spark, self.name = spark, name
        self.part, self.formula, self.also_by = part, formula, list(also_by)
        self.data: str | None = None
        self.columns: list[str] = []
        self.held: dict[str | None, list[str]] = {}
        self.past: list[str] = []  # data tables of earlier whole replacements
        self.note: dict | None = None
        if spark.catalog.tableExists(name):
            found = [r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {quoted(name)}").collect() if r[0] == PROPERTY]
            if not found:
                raise ValueError(f"{name} is a plain table, not a store; write its rows to a new store first")
            state = json.loads(found[0])
            self.part, self.formula, self.also_by = state["part"], state["formula"], state["also_by"]
            self.data, self.columns, self.past, self.note = state["data"], state["columns"], state["past"], state["note"]
            for load, parts in state["held"].items():
                for value in parts:
                    self.held.setdefault(value, []).append(load)

    @staticmethod
    def is_store(spark: SparkSession, name: str) -> bool:
        return spark.catalog.tableExists(name) and any(
            r[0] == PROPERTY for r in spark.sql(f"SHOW TBLPROPERTIES {quoted(name)}").collect())

    def write(self, rows: DataFrame) -> Load:
        """Write rows under a new id; the store doesn't show them before ``show``."""
        load = uuid.uuid4().hex[:12]
        self.columns = self.columns or rows.columns
        rows = rows.select(*self.columns)
        if self.formula:
            rows = rows.withColumn(self.part, F.expr(self.formula))
        inner = [c for c in [self.part, *self.also_by] if c]
        self.data = self.data or f"{self.name}__{load}"
        (rebalanced(rows, inner).withColumn(LOAD, F.lit(load)).write.format("parquet").mode("append")
         .partitionBy(LOAD, *inner).saveAsTable(self.data))
        found = self.spark.sql(f"SHOW PARTITIONS {quoted(self.data)} PARTITION (`{LOAD}` = '{load}')").collect()
        if not self.part:
            return Load(load, [None] if found else [])
        values = {unquote(r[0].split("/")[1].partition("=")[2]) for r in found}
        return Load(load, [None if v == "__HIVE_DEFAULT_PARTITION__" else v for v in sorted(values)])

    def _condition(self, held: dict[str | None, list[str]]) -> str:
        """SQL that is true for the rows of the given loads and parts."""
        by_load: dict[str, list[str | None]] = {}
        for value, loads in held.items():
            for load in loads:
                by_load.setdefault(load, []).append(value)
        if not self.part:
            return " OR ".join(f"`{LOAD}` = '{load}'" for load in by_load) or "false"
        kind = self.spark.table(self.data).schema[self.part].dataType.simpleString() if by_load else ""
        terms = []
        for load, values in by_load.items():
            listed = ", ".join(f"CAST({text_literal(v)} AS {kind})" for v in values if v is not None)
            either = [f"`{self.part}` IN ({listed})"] * bool(listed) + [f"`{self.part}` IS NULL"] * (None in values)
            terms.append(f"(`{LOAD}` = '{load}' AND ({' OR '.join(either)}))")
        return " OR ".join(terms) or "false"

    def rows(self, parts: Iterable[str | None] | None = None) -> DataFrame:
        """The current rows, of the given parts only if there are any given; no other part is read."""
        wanted = self.held if parts is None else {p: self.held[p] for p in parts if p in self.held}
        return self.spark.table(self.data).where(self._condition(wanted)).select(*self.columns)

    def rows_of(self, load: Load) -> DataFrame:
        return self.spark.table(self.data).where(F.col(LOAD) == load.id).select(*self.columns)

    def show(self, held: dict[str | None, list[str]], note: dict | None = None) -> DataFrame:
        """Make exactly the given loads of each part current, in one step; ``note`` is kept beside them."""
        by_load: dict[str, list[str | None]] = {}
        for value, loads in held.items():
            for load in loads:
                by_load.setdefault(load, []).append(value)
        state = json.dumps({"data": self.data, "columns": self.columns, "part": self.part, "formula": self.formula,
                            "also_by": self.also_by, "held": by_load, "past": self.past, "note": note}, ensure_ascii=False)
        shown = ", ".join(f"`{c}`" for c in self.columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {quoted(self.name)} TBLPROPERTIES ('{PROPERTY}' = {text_literal(state)}) "
                       f"AS SELECT {shown} FROM {quoted(self.data)} WHERE {self._condition(held)}")
        self.held, self.note = held, note
        return self.spark.table(self.name)

    def replace(self, rows: DataFrame, parts: Iterable[str | None] = (), keep=None, note: dict | None = None) -> DataFrame:
        """Make the parts of ``rows``, and all of ``parts``, hold exactly ``rows``, in one step, and keep ``note``.

        ``keep(old, new)`` picks the stored rows of those parts that stay beside the new ones.
        Other parts are neither read nor written.
        """
        new = self.write(rows)
        replaced = {*parts, *new.parts}
        held = {value: loads for value, loads in self.held.items() if value not in replaced}
        held |= {value: [new.id] for value in new.parts}
        if keep and any(value in self.held for value in replaced):
            kept = self.write(keep(self.rows(replaced), self.rows_of(new)))
            for value in kept.parts:
                held[value] = [*held.get(value, []), kept.id]
        return self.show(held, note)

    def replace_all(self, rows: DataFrame, unless_empty: bool = False, part: str | None = None, formula: str | None = None,
                    also_by: Sequence[str] = ()) -> DataFrame:
        """Make the store hold exactly ``rows``, with their columns and under a new division, in one step."""
        new = Store.__new__(Store)
        new.spark, new.name, new.part, new.formula, new.also_by = self.spark, self.name, part, formula, list(also_by)
        new.data, new.columns, new.note = None, [], None
        new.past = [*self.past, *([self.data] if self.data else [])]
        load = new.write(rows)
        if unless_empty and not load.parts and self.data:
            self.spark.sql(f"DROP TABLE {quoted(new.data)}")
            return self.spark.table(self.name)
        shown = new.show({value: [load.id] for value in load.parts})
        self.__dict__.update(new.__dict__)
        return shown

    def append(self, rows: DataFrame) -> Load:
        """Add ``rows`` to what their parts hold, in one step."""
        new = self.write(rows)
        self.show(self.held | {value: [*self.held.get(value, []), new.id] for value in new.parts}, self.note)
        return new

    def drop(self, parts: Iterable[str | None]) -> list[str]:
        """Take the given parts out of the store; returns those that it had."""
        gone = [value for value in self.held if value in set(parts)]
        if gone:
            self.show({value: loads for value, loads in self.held.items() if value not in gone}, self.note)
        return gone

    def drop_old_loads(self) -> None:
        """Delete the rows that no part shows any more; queries that began before the last loads may fail."""
        current = {load for loads in self.held.values() for load in loads}
        found = {r[0].split("/")[0].partition("=")[2] for r in self.spark.sql(f"SHOW PARTITIONS {quoted(self.data)}").collect()}
        for load in sorted(found - current):
            self.spark.sql(f"ALTER TABLE {quoted(self.data)} DROP IF EXISTS PARTITION (`{LOAD}` = '{load}')")
        for name in self.past:
            self.spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
        self.past = []
        self.show(self.held, self.note)
