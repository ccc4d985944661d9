"""A date-partitioned Parquet table with atomic commits.

Overwriting partitions in place leaves the table inconsistent if a job fails midway. Instead, Spark
writes each change to a new folder, ``data/load=<id>/<date column>=<date>``, and a small manifest in
``_commits`` then lists the folders that make up the table. Unaffected dates are neither read nor
rewritten. Windows far from their log date are caused by clock skew and can span thousands of dates,
so these outliers ("stray" parts) share one folder per load.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_diff, when

from logwright import filesystem
from logwright.functions.pruning import (
    AFTER_CENTURY,
    WINDOW_DATE_SQL,
    collect_distinct_dates,
    window_date,
)
from logwright.schemas import TableSpec, ddl
from logwright.workspace import write_and_read

Dates = Iterable[date | str]


# A date's parts are compacted once more than this many are at the same compaction level.
MERGE_FAN_IN = 16
# A part of at least this size is efficient to read on its own and is not compacted again.
FULL_PART_BYTES = 128 << 20

_NEAR_DAYS = 7
_STRAY_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_FULL = -1


class Part(NamedTuple):
    """The data written by one load for one date. ``merges`` is its compaction level."""

    date: str
    load: str
    is_stray: bool = False
    merges: int = 0


class ScanGroup(NamedTuple):
    """Folders to scan together, with a SQL date expression and a predicate for current rows."""

    folders: list[str]
    date: str
    condition: str


class Table:
    """A table stored at ``root``. It reads as empty until its first commit creates it."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.data_folder = f"{self.root}/data"
        self.journal = filesystem.CommitLog(spark, f"{self.root}/_commits")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest snapshot by default."""
        version = self.journal.version() if version is None else version
        manifest = self.journal.read(version)
        parts = frozenset(Part(*part) for part in manifest.get("parts", ()))
        types = manifest.get("types", self.spec.spark_types)
        return Snapshot(self, version, types, parts, manifest.get("notes", {}))

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the committed rows, optionally filtered to ``dates``."""
        return self.snapshot().read(dates)

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the latest snapshot. Call only when no load is running."""
        names = filesystem.glob_paths(
            self.spark, self.data_folder, self.folder_name(Part("*", "*"))
        )
        return sorted(
            {f"{self.data_folder}/{name}" for name in names} - self.snapshot().folders
        )

    def folder(self, part: Part) -> str:
        """Return the full path of a part's folder."""
        return f"{self.data_folder}/{self.folder_name(part)}"

    def folder_name(self, part: Part) -> str:
        """Return the path of a part's folder relative to the data folder."""
        date_folder = (
            f"/{self.spec.date_column}={_STRAY_FOLDER if part.is_stray else part.date}"
        )
        return f"load={part.load}{date_folder if self.spec.folder_per_date else ''}"

    def has_own_folder(self, part: Part) -> bool:
        """Return whether a part's folder is dedicated to a single date."""
        return self.spec.folder_per_date and not part.is_stray


@dataclass(frozen=True)
class Snapshot:
    """An immutable table state. Each change returns a new snapshot, visible only after ``commit``.

    ``notes`` holds metadata committed atomically with the rows, such as the last assigned id.
    ``rebalances`` is false for a write whose input is already partitioned by date.
    """

    table: Table
    version: int
    types: dict[str, str]
    parts: frozenset[Part]
    notes: dict[str, Any]
    rebalances: bool = True

    @property
    def dates(self) -> list[str]:
        """The dates that have rows, as sorted ISO strings."""
        return sorted({part.date for part in self.parts})

    @property
    def folders(self) -> set[str]:
        """The data folders referenced by this snapshot."""
        return set(map(self.table.folder, self.parts))

    def dates_before(self, cutoff: date) -> list[str]:
        """Return dates whose rows all precede ``cutoff``. Years past 9999 have a ``+`` prefix."""
        upper_bound = str(min(cutoff, AFTER_CENTURY))
        return [
            day for day in self.dates if day < upper_bound and not day.startswith("+")
        ]

    def reached_by(self, log_dates: Dates) -> Snapshot:
        """Prune a windowed table to the parts that may contain rows from ``log_dates``."""
        offsets = [timedelta(days) for days in range(-_NEAR_DAYS, _NEAR_DAYS + 1)]
        nearby_dates = {
            str(date.fromisoformat(str(day)) + offset)
            for day in log_dates
            for offset in offsets
        }
        parts = (
            p
            for p in self.parts
            if p.date in nearby_dates or not self.table.has_own_folder(p)
        )
        return replace(self, parts=frozenset(parts))

    def selections(self) -> list[ScanGroup]:
        """Build the scan groups. Shared folders need a filter, as they may hold replaced dates."""
        table = self.table
        date_column = self.table.spec.date_column
        dedicated_parts = frozenset(filter(table.has_own_folder, self.parts))
        groups = (
            [
                ScanGroup(
                    sorted(map(table.folder_name, dedicated_parts)), date_column, "true"
                )
            ]
            if dedicated_parts
            else []
        )
        if shared_parts := sorted(self.parts - dedicated_parts):
            date_sql = WINDOW_DATE_SQL if table.spec.folder_per_date else date_column
            date_literals = ", ".join(
                dict.fromkeys(f"DATE '{part.date}'" for part in shared_parts)
            )
            part_keys = ", ".join(f"'{part.load}{part.date}'" for part in shared_parts)
            condition = f"{date_sql} IN ({date_literals}) AND concat(load, STRING({date_sql})) IN ({part_keys})"
            groups.append(
                ScanGroup(
                    sorted(set(map(table.folder_name, shared_parts))),
                    date_sql,
                    condition,
                )
            )
        return groups

    def scan(self, dates: Dates | None = None) -> DataFrame:
        """Like ``read``, but always include the partition column to allow partition pruning."""
        table = self.table
        date_column = self.table.spec.date_column
        types = self.types | {date_column: "DATE"}
        pruned_snapshot = self if dates is None else self.since(self.without(dates))
        if not pruned_snapshot.parts:
            return table.spark.sql(empty_result_sql(types))

        def read_group(group: ScanGroup) -> DataFrame:
            reader = table.spark.read.schema(ddl(types | {"load": "STRING"}))
            folders = (f"{table.data_folder}/{folder}" for folder in group.folders)
            df = reader.option("basePath", table.data_folder).parquet(*folders)
            columns = (
                f"{group.date} AS {name}" if name == date_column else name
                for name in types
            )
            return df.filter(group.condition).selectExpr(*columns)

        return reduce(DataFrame.union, map(read_group, pruned_snapshot.selections()))

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the snapshot's rows, optionally filtered to ``dates``."""
        return self.scan(dates).selectExpr(*self.types)

    def without(self, dates: Dates) -> Snapshot:
        """Return a snapshot that excludes all rows for ``dates``."""
        excluded_dates = set(map(str, dates))
        return replace(
            self, parts=frozenset(p for p in self.parts if p.date not in excluded_dates)
        )

    def adding(self, rows: DataFrame) -> Snapshot:
        """Append ``rows``, cast to the table schema."""
        return replace(self, parts=self.parts | self._write(rows))

    def replacing(self, rows: DataFrame, grouped: bool = False) -> Snapshot:
        """Overwrite the date partitions present in ``rows``.

        Set ``grouped`` to skip the shuffle when the input is already partitioned by date.
        """
        new_parts = replace(self, rebalances=not grouped)._write(rows)
        return replace(
            self, parts=self.without(part.date for part in new_parts).parts | new_parts
        )

    def compacted(
        self, fold: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> Snapshot:
        """Compact dates that have many small parts, applying ``fold`` to the combined rows.

        Compaction is tiered: only parts at the same level are merged. After n loads, each row has
        been rewritten about log n times and a date has about ``MERGE_FAN_IN`` * log n parts.
        """
        table, parts = self.table, self.parts
        parts_per_level = Counter(
            part._replace(load="") for part in parts if part.merges != _FULL
        )
        candidates = {
            part
            for part in parts
            if parts_per_level[part._replace(load="")] > MERGE_FAN_IN
        }
        full_parts = {
            part
            for part in filter(table.has_own_folder, candidates)
            if filesystem.get_directory_size(table.spark, table.folder(part))
            >= FULL_PART_BYTES
        }
        parts = parts - candidates | {
            part._replace(merges=_FULL) for part in full_parts
        }
        for level in {part.merges for part in candidates - full_parts}:
            small_parts = frozenset(
                part for part in candidates - full_parts if part.merges == level
            )
            compacted_parts = self._write(fold(replace(self, parts=small_parts).read()))
            parts |= {part._replace(merges=level + 1) for part in compacted_parts}
        return replace(self, parts=parts)

    def since(self, base_snapshot: Snapshot) -> Snapshot:
        """Return a snapshot of only the parts written since ``base_snapshot``."""
        return replace(self, parts=self.parts - base_snapshot.parts)

    def noting(self, **notes: Any) -> Snapshot:
        """Return a snapshot with ``notes`` merged into its metadata."""
        return replace(self, notes=self.notes | notes)

    def commit(self) -> None:
        """Commit this snapshot. Raises ``FileExistsError`` on a concurrent modification."""
        manifest = {
            "types": self.types,
            "parts": sorted(map(list, self.parts)),
            "notes": self.notes,
        }
        if manifest != self.table.journal.read(self.version):
            self.table.journal.write(self.version + 1, manifest)

    def _write(self, rows: DataFrame) -> frozenset[Part]:
        spec = self.table.spec
        date_column = self.table.spec.date_column
        casts = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.types.items()
        )
        output_df = rows.selectExpr(*casts)
        if date_column not in self.types:
            date_expr = window_date()
            if spec.folder_per_date and "log_date" in self.types:
                date_expr = when(
                    F.abs(date_diff(date_expr, "log_date")) <= _NEAR_DAYS, date_expr
                )
            output_df = output_df.withColumn(date_column, date_expr)
        if spec.shuffled:
            # Rebalancing splits a large date partition across tasks and writes a small one as one file.
            output_df = (
                output_df.hint("rebalance", date_column)
                if self.rebalances
                else output_df
            )
            output_df = output_df.sortWithinPartitions(date_column, *spec.order)
        # The "n" prefix stops partition type inference from parsing the load id as a number.
        folder = filesystem.allocate_unique_directory(self.table.data_folder, "load=n")
        load_id = folder.rpartition("=")[2]
        if not spec.folder_per_date:
            dates = collect_distinct_dates(
                write_and_read(output_df, folder), date_column
            )
            return frozenset(Part(day, load_id) for day in dates)
        output_df.write.partitionBy(date_column).parquet(folder)
        partition_names = filesystem.glob_paths(
            self.table.spark, folder, f"{date_column}=*"
        )
        parts = {Part(name.partition("=")[2], load_id) for name in partition_names}
        if date_column not in self.types and Part(_STRAY_FOLDER, load_id) in parts:
            parts.remove(Part(_STRAY_FOLDER, load_id))
            reader = self.table.spark.read.schema("window_start TIMESTAMP")
            outliers_df = reader.parquet(f"{folder}/{date_column}={_STRAY_FOLDER}")
            dates = collect_distinct_dates(
                outliers_df.select(window_date().alias(date_column)), date_column
            )
            parts |= {Part(day, load_id, is_stray=True) for day in dates}
        return frozenset(parts)


def empty_result_sql(types: dict[str, str]) -> str:
    """Build a SQL query that returns an empty result with the given schema."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items()
    )
    return f"SELECT {null_columns} LIMIT 0"
