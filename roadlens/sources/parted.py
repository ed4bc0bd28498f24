"""A stored table of which single parts can be replaced while readers go on.

Rows lie in a fixed number of parts by a hash of their key columns.  Each load writes the parts
that it changes to folders of its own, and then announces the table's new state: one row for each
folder of each part, in one small file that appears as a whole.  Readers take the last state
announced.  So a load that stops midway changes nothing, and its files are never read.

    <table>/loads/<load>/_part=<n>/   rows
    <table>/states/                   part, folder, state number, label

One load may run at a time.  Folders of earlier states stay until the owner of the table clears them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlens.session import read_if_written

STATES = "part int, folder string, state long, label string"

# A part with no more new and stored rows than these is corrected by one task, with the new keys in memory.
NEW_ROWS_A_TASK = 4_000_000
STORED_ROWS_A_TASK = 40_000_000


@dataclass(frozen=True)
class PartedTable:
    """A table at ``path`` whose rows lie in ``parts`` parts by ``keys``; both are fixed once it holds rows."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    parts: int = 64

    def part_of(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")

    def _announced(self) -> list[tuple[int, str | None, int, str]]:
        """The parts of the last state; never more than two rows for each."""
        states = read_if_written(self.spark, f"{self.path}/states", STATES)
        last = states.agg(F.max("state")).first()[0]
        return [] if last is None else [tuple(r) for r in states.where(F.col("state") == last).collect()]

    def _announce(self, held: dict[int, list[str]], number: int, label: str) -> None:
        """Make these folders the whole table."""
        state = [(p, folder, number, label) for p in range(self.parts) for folder in held.get(p) or [None]]
        self.spark.createDataFrame(state, STATES).coalesce(1).write.mode("append").parquet(f"{self.path}/states")

    def label(self) -> str | None:
        """What the last load was labelled with, None before the first one."""
        announced = self._announced()
        return announced[0][3] if announced else None

    def _held(self) -> tuple[dict[int, list[str]], int]:
        """The folders of each part that has any, and the number of the next state."""
        announced = self._announced()
        held: dict[int, list[str]] = {}
        for part, folder, _, _ in announced:
            if folder:
                held.setdefault(part, []).append(folder)
        return held, announced[0][2] + 1 if announced else 0

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def _written(self, load: str) -> dict[int, int]:
        """How many rows a load wrote to each part."""
        written = self.spark.read.schema("_part int").parquet(f"{self.path}/{load}")
        return {r["_part"]: r["count"] for r in written.groupBy("_part").count().collect()}

    def read(self) -> DataFrame:
        """All rows of the last announced state."""
        return self._rows([folder for folders in self._held()[0].values() for folder in folders])

    def replace(self, parts: set[int], change: Callable[[DataFrame], DataFrame], label: str = "") -> None:
        """Replace the given parts by ``change`` of the rows they hold now; all rows must stay in these parts.

        A part that ``change`` leaves without rows is empty afterwards; all other parts are not read.
        """
        held, number = self._held()
        load = f"loads/{uuid.uuid4().hex}"
        rows = change(self._rows([folder for p in sorted(parts) for folder in held.get(p, [])]))
        # Rebalancing gives a part one file, or several where it is large.
        placed = rows.select(*self.schema.names, self.part_of().alias("_part")).hint("rebalance", "_part")
        placed.write.partitionBy("_part").parquet(f"{self.path}/{load}")
        filled = {p: [f"{load}/_part={p}"] for p in self._written(load)}
        self._announce(held | {p: [] for p in parts} | filled, number, label)

    def replace_keys(self, rows: DataFrame) -> None:
        """Replace all stored rows of every key in ``rows`` by ``rows``.

        Whole rows are not shuffled: each task writes its new rows straight to their parts.
        Then one task for each changed part reads the new keys there and copies the stored rows of all
        other keys.  Only parts too large for a task are shuffled, so give a very large table more parts.
        """
        held, number = self._held()
        load, kept = f"loads/{uuid.uuid4().hex}", f"loads/{uuid.uuid4().hex}"
        placed = rows.select(*self.schema.names, self.part_of().alias("_part"))
        placed.write.partitionBy("_part").parquet(f"{self.path}/{load}")
        new = self._written(load)

        both = sorted(held.keys() & new.keys())
        old = self._rows([folder for p in both for folder in held[p]]).groupBy(self.part_of().alias("_part")).count()
        small = {r["_part"] for r in old.collect() if r["count"] <= STORED_ROWS_A_TASK and new[r["_part"]] <= NEW_ROWS_A_TASK}

        def keep(part: int) -> None:
            others = self._without_keys(held[part], f"{load}/_part={part}", part in small)
            others.write.parquet(f"{self.path}/{kept}/_part={part}")

        with ThreadPoolExecutor(64) as pool:
            list(pool.map(keep, both))
        if new:
            changed = {p: [f"{load}/_part={p}"] + [f"{kept}/_part={p}"] * (p in held) for p in new}
            self._announce(held | changed, number, "")

    def _without_keys(self, folders: list[str], named_in: str, small: bool) -> DataFrame:
        """The rows in ``folders`` whose key has no row in the folder ``named_in``."""
        stored_rows, named = self._rows(folders), self._rows([named_in]).select(*self.keys)
        if small:
            # Two sides of one partition each are joined where they are read.
            stored_rows, named = stored_rows.coalesce(1), named.coalesce(1)
        named = named.distinct().select(*[F.col(k).alias(f"_{k}") for k in self.keys], F.lit(True).alias("_named"))
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys]
        # An anti join would be moved beneath coalesce, and shuffle both sides.
        joined = stored_rows.join(named.hint("shuffle_hash") if small else named, same, "left")
        return joined.where(F.col("_named").isNull()).select(*self.schema.names)


def load_corrections(table: PartedTable, extract: DataFrame) -> None:
    """Replace all stored rows of every key that ``extract`` names by its rows, and add new keys.

    The extract holds everything that is known of each key it names, so stored rows it lacks were withdrawn.
    Rows repeat as often as they do in the extract, and a NULL key is a key like any other.  Only
    the parts in which these keys lie are read and written.  Loading the same extract again leaves the same rows.
    """
    table.replace_keys(extract)
