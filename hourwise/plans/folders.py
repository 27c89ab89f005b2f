"""Tables made of one folder for each day, changed together in one step.

A run writes new folders beside the old ones and then publishes one list of live folders for all tables. Readers see all
tables before the run or all of them after it. A day can become empty: it is no longer in the list. A run that stops
half-way publishes nothing, and its folders are never read.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.plans.warehouse import Warehouse, setting

LIVE = "live_folders"
PART = "_part"
OPEN_FILES = 32
_LIVE_SCHEMA = "table string, day date, folder string, schema string"


class FolderRun:
    """One run over the day tables of a warehouse: it sees its own changes, others see them once published.

    The list of live folders has a row for each table, day and run that added to the day, so it grows with the calendar,
    not with the rows. Runs over the same tables must follow each other.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        rows = warehouse.read(LIVE).collect() if warehouse.exists(LIVE) else []
        self._live: list[tuple[str, dt.date | None, str | None, str]] = [tuple(r) for r in rows]

    def exists(self, table: str) -> bool:
        return any(name == table for name, *_ in self._live)

    def days(self, table: str) -> set[dt.date | None]:
        """Days with a folder; None stands for rows without a day."""
        return {day for name, day, folder, _ in self._live if name == table and folder}

    def read(self, table: str, days: Iterable[dt.date | None] | None = None) -> DataFrame:
        """The table's live rows, or those of some days only; other folders aren't opened."""
        wanted = None if days is None else set(days)
        schema = T.StructType.fromJson(json.loads(next(schema for name, _, _, schema in self._live if name == table)))
        folders = [folder for name, day, folder, _ in self._live if name == table and folder and (wanted is None or day in wanted)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def append(self, table: str, rows: DataFrame, day: str, by_day: bool = False) -> DataFrame:
        """Add rows, each to the day in its column ``day``; returns what was written, read back.

        With ``by_day``, rows are written where they are, and not moved first so that each day gets few files.  This
        suits rows that come day by day, as from a table of this kind, or that have few days, such as first days of months.
        """
        folder = os.path.join(self.warehouse.path(table), f"run-{uuid.uuid4().hex}")
        dated = rows.withColumn(PART, F.col(day).cast("date"))
        with setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES if by_day else 0):  # few days aren't sorted
            (dated if by_day else dated.hint("rebalance", PART)).write.partitionBy(PART).parquet(folder, compression="zstd")
        written = self.spark.read.schema(dated.schema).parquet(folder)
        parts = [r[0] for r in written.select(PART).distinct().collect()]
        schema = json.dumps(json.loads(rows.schema.json()))
        empty = [] if self.exists(table) else [(table, None, None, schema)]  # keeps the columns of a table without rows
        self._live += empty + [(table, part, os.path.join(folder, f"{PART}={part or '__HIVE_DEFAULT_PARTITION__'}"), schema) for part in parts]
        return written.drop(PART)

    def replace(self, table: str, rows: DataFrame, day: str, days: Iterable[dt.date | None], by_day: bool = False) -> DataFrame:
        """Put rows in place of all that the table has on ``days``; days without new rows become empty."""
        gone = set(days)
        before, self._live = self._live, [x for x in self._live if x[0] != table or x[2] is None or x[1] not in gone]
        try:
            return self.append(table, rows, day, by_day)
        except BaseException:
            self._live = before
            raise

    def divide(self, table: str, other: str, rows: DataFrame, moved: str, day: str, days: Iterable[dt.date | None]) -> None:
        """Replace what ``table`` has on ``days`` by ``rows``, but add those that are true in column ``moved`` to ``other``.

        Both tables are written in one pass, so rows are shuffled once.
        """
        folder = os.path.join(self.warehouse.path(table), f"run-{uuid.uuid4().hex}")
        marked = rows.withColumns({moved: F.coalesce(moved, F.lit(False)), PART: F.col(day).cast("date")})
        marked.hint("rebalance", moved, PART).write.partitionBy(moved, PART).parquet(folder)
        parts = self.spark.read.schema(marked.schema).parquet(folder).select(moved, PART).distinct().collect()
        schema, gone = json.dumps(json.loads(rows.drop(moved).schema.json())), set(days)
        empty = [(name, None, None, schema) for name in (table, other) if not self.exists(name)]
        self._live = [x for x in self._live if x[0] != table or x[2] is None or x[1] not in gone] + empty
        for is_moved, part in parts:
            place = os.path.join(folder, f"{moved}={str(is_moved).lower()}", f"{PART}={part or '__HIVE_DEFAULT_PARTITION__'}")
            self._live.append((other if is_moved else table, part, place, schema))

    def did(self, step: str) -> bool:
        """Whether a published run was marked with this step."""
        return any(name == step for name, *_ in self._live)

    def mark(self, step: str) -> None:
        """Keep with this run's changes that they belong to a step, so that repeating it can be left out."""
        self._live.append((step, None, None, "{}"))

    def publish(self) -> None:
        """Let others see the changes of this run, all at once."""
        self.warehouse.snapshot(self.spark.createDataFrame(self._live, _LIVE_SCHEMA), LIVE)
