"""The raw archive: UTF-8 text files in one folder per date.

Files are never changed or overwritten. A corrected date is written beside the original, under
``_revisions``. One small record there then adds the correction and names the very files that it
supersedes. The same record names the files that were retired to another archive. A file that
arrives later, even under an old name, is in no such list, and is read like any other.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    lpad,
    month,
    pmod,
    substring_index,
    unix_millis,
    url_decode,
    when,
    year,
)

from logwright import filesystem
from logwright.filesystem import FileStatus
from logwright.functions.text import BYTE_ORDER_MARK
from logwright.operators.parsing import dead_letter_text
from logwright.session import overridden
from logwright.sources.layout import PARTITIONED, Layout

log = logging.getLogger(__name__)

_REVISIONS = "_revisions"
# A task writes up to this many partitions concurrently before falling back to a sort-based write.
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters", 64
_PARTITION_DATE = "make_date(INT(year), INT(month), INT(day))"
_READING_ORDER = "struct(_metadata.file_name, _metadata.file_block_start, monotonically_increasing_id() AS step)"
_EMPTY_LINES_SQL = """SELECT DATE(NULL) AS log_date, STRING(NULL) AS raw_line,
    struct('' AS file_name, 0L AS file_block_start, 0L AS step) AS line_id LIMIT 0"""

Files = dict[date, list[FileStatus]]

day_folder = PARTITIONED.folder


class MissingDatesError(FileNotFoundError):
    """Raised when requested dates have no files in the archive."""

    def __init__(self, root: str, dates: list[date]):
        super().__init__(f"no log file in {root} for {', '.join(map(str, dates))}")
        self.dates = dates


class DateHistory(NamedTuple):
    """The correction and retirement state of a date's files.

    Attributes:
        revision: the folder of the current correction, relative to the archive root.
        superseded: the files excluded from reads.
        copies: the files in another archive that hold the date's retired lines.
        retired: whether those copies are still current. Correcting the date resets this.
    """

    revision: str | None = None
    superseded: Iterable[FileStatus] = ()
    copies: Iterable[str] = ()
    retired: bool = False


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return the calendar dates from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the range from {start_date} to {end_date} ends before it starts"
        )
    return [
        start_date + timedelta(days) for days in range((end_date - start_date).days + 1)
    ]


def partition_columns(date_expr: Column) -> dict[str, Column]:
    """Derive zero-padded year, month and day partition columns from a date column."""

    def zero_pad(number: Column, width: int) -> Column:
        text = number.cast("string")
        return when(number >= 10 ** (width - 1), text).otherwise(lpad(text, width, "0"))

    return {
        "year": zero_pad(year(date_expr), 4),
        "month": zero_pad(month(date_expr), 2),
        "day": zero_pad(F.day(date_expr), 2),
    }


def write_text(
    lines: DataFrame,
    root: str,
    partition_cols: dict[str, Column],
    compression: str = "none",
) -> None:
    """Append each ``raw_line`` to its partition as text, so that it round-trips unchanged.

    If there is a ``line_id`` column, lines are range-partitioned and sorted by it, so that file
    names and positions preserve their order. Otherwise they are not shuffled.

    Readers strip a byte-order mark (BOM) at the start of a file. The rare lines that start with one
    are counted during the write, then written to separate files that begin with an extra BOM.
    """
    sort_cols = ["line_id"] if "line_id" in lines.columns else []
    df = lines.withColumns(partition_cols).select(
        "raw_line", *partition_cols, *sort_cols
    )
    has_bom = coalesce(col("raw_line").startswith(BYTE_ORDER_MARK), lit(False))

    def append(output_df: DataFrame, text: Column) -> None:
        writer = output_df.select(
            text.alias("value"), *partition_cols
        ).write.partitionBy(*partition_cols)
        writer.mode("append").option("maxRecordsPerFile", 0).text(
            root, compression=compression
        )

    observation = Observation()
    partitioned_df = (
        df.repartitionByRange(*partition_cols, *sort_cols) if sort_cols else df
    )
    non_bom_df = partitioned_df.observe(
        observation, count_if(has_bom).alias("marks")
    ).filter(~has_bom)
    text = coalesce("raw_line", lit(""))
    if sort_cols:
        append(non_bom_df.sortWithinPartitions(*partition_cols, *sort_cols), text)
    else:
        with overridden(lines.sparkSession, *_MAX_WRITERS_CONF):
            append(non_bom_df, text)
    if observation.get["marks"]:
        # Write lines with the same dead-letter text to one file to preserve their relative order.
        num_partitions = lines.sparkSession.sparkContext.defaultParallelism
        partition_id = pmod(F.hash(dead_letter_text()), lit(num_partitions))
        bom_df = (
            df.filter(has_bom)
            .withColumn("task", partition_id)
            .repartitionById(num_partitions, "task")
        )
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols, "task").orderBy(*sort_cols, "raw_line")
        )
        append(
            bom_df,
            concat(when(row_number == 1, BYTE_ORDER_MARK).otherwise(""), "raw_line"),
        )


class RawArchive:
    """An archive of raw lines partitioned by log date, on any Hadoop file system."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        compression: str = "none",
        layout: Layout = PARTITIONED,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compression = compression
        self.layout = layout
        self._journal = filesystem.CommitLog(spark, f"{self.root}/{_REVISIONS}")

    def version(self) -> int:
        """Return the archive version, which increases with each correction and retirement."""
        return self._journal.version()

    def history(self, version: int | None = None) -> dict[date, DateHistory]:
        """Return the history of corrected or retired dates as of ``version`` (default: latest)."""
        record = self._journal.read(self.version() if version is None else version)
        return {
            date.fromisoformat(day): DateHistory(
                revision, {FileStatus(*file) for file in files}, *rest
            )
            for day, (revision, files, *rest) in record.items()
        }

    def dates(self) -> list[date]:
        """List the dates that have a folder, ascending, excluding fully superseded dates."""
        history = self.history()
        folders = filesystem.glob_paths(self.spark, self.root, self.layout.glob)
        folder_dates = set(filter(None, map(self.layout.date_of, folders)))
        dates_to_check = [
            day
            for day, entry in history.items()
            if day in folder_dates or entry.revision
        ]
        return sorted(folder_dates - history.keys() | self.files(dates_to_check).keys())

    def available(self, dates: Iterable[date]) -> list[date]:
        """Return the requested dates that exist in the archive, and warn about missing ones."""
        requested_dates = set(dates)
        available_dates = {
            day for day, paths in self._paths(requested_dates).items() if paths
        }
        for day in sorted(requested_dates - available_dates):
            log.warning("no log file in %s for %s", self.root, day)
        return sorted(available_dates)

    def files(self, dates: Iterable[date]) -> Files:
        """List the current files by date, including empty files. Omit dates that have none."""
        history = self.history()
        files_by_date = {
            day: self._current(day, history.get(day, DateHistory())) for day in dates
        }
        return {day: files for day, files in files_by_date.items() if files}

    def read(
        self, dates: Iterable[date] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read ``log_date`` and ``raw_line``, scanning only folders for ``dates`` (default: all).

        Set ``numbered`` to add a ``line_id`` that sorts by file name and position.
        Raises ``MissingDatesError`` if a requested date is not in the archive.
        """
        paths = self._paths(self.dates() if dates is None else sorted(set(dates)))
        if missing_dates := [day for day in paths if not paths[day]]:
            raise MissingDatesError(self.root, missing_dates)
        return self._scan([path for day in paths for path in paths[day]], numbered)

    def read_files(self, files: Files) -> DataFrame:
        """Like ``read``, but read exactly these files, ignoring any that arrive concurrently."""
        return self._scan(
            [file.path for day in files for file in files[day]], numbered=False
        )

    def stream(
        self, files_per_batch: int | None = None, version: int | None = None
    ) -> DataFrame:
        """Stream the lines that ``read`` currently returns, followed by newly arriving lines.

        A stream cannot retract lines, so it ignores later corrections. Resume it with its original
        ``version``, or it would emit the corrections in addition to the lines they replace.
        """
        history = self.history(version)
        revisions = [
            f"{entry.revision}/{day_folder(day)}"
            for day, entry in history.items()
            if entry.revision
        ]
        # By default Spark skips files a week older than the newest, which could drop late copies.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream_df = reader.text(
            f"{self.root}/{{{','.join([self.layout.glob, *revisions])}}}"
        )

        path = self._relative_path()
        log_date = self.layout.date_at(path)
        if revisions:
            revision_log_date = PARTITIONED.date_at(substring_index(path, "/", -4))
            log_date = when(path.startswith(_REVISIONS), revision_log_date).otherwise(
                log_date
            )
        if superseded_keys := [
            " ".join(map(str, f))
            for entry in history.values()
            for f in entry.superseded
        ]:
            decoded_path = url_decode(F.replace(path, lit("+"), lit("%2B")))
            file_metadata = "_metadata.file_size", unix_millis(
                "_metadata.file_modification_time"
            )
            stream_df = stream_df.filter(
                ~concat_ws(" ", decoded_path, *file_metadata).isin(superseded_keys)
            )
        lines = stream_df.select(
            log_date.alias("log_date"), col("value").alias("raw_line")
        )
        return lines.filter("log_date IS NOT NULL")

    def append(self, lines: DataFrame) -> None:
        """Append lines to their ``log_date`` partitions. Nulls are written as empty lines."""
        if self.layout == PARTITIONED:
            self._write(lines, self.root)
            return
        staging_dir = filesystem.allocate_unique_directory(self.root, "_draft-")
        self._write(lines, staging_dir)
        for file in filesystem.list_files(self.spark, staging_dir):
            folder = self.layout.folder(PARTITIONED.date_of(file.path))
            target_path = f"{self.root}/{folder}/{file.path.rpartition('/')[2]}"
            filesystem.publish(self.spark, f"{staging_dir}/{file.path}", target_path)
        filesystem.delete_owned_paths(self.spark, [staging_dir])

    def replace(self, lines: DataFrame) -> list[date]:
        """Atomically replace all files for the dates in ``lines``, and return those dates."""
        revision_dir = filesystem.allocate_unique_directory(
            f"{self.root}/{_REVISIONS}", "lines-"
        )
        self._write(lines, revision_dir)
        folders = filesystem.glob_paths(self.spark, revision_dir, PARTITIONED.glob)
        dates = list(filter(None, map(PARTITIONED.date_of, folders)))
        correction = {
            "revision": revision_dir.removeprefix(f"{self.root}/"),
            "retired": False,
        }
        self._record(self.files(dates), dict.fromkeys(dates, correction))
        return dates

    def withdraw(self, files: Files) -> None:
        """Atomically soft-delete files by marking them as superseded."""
        self._record(files, {})

    def retire(self, files: Files, copies: Files) -> None:
        """Soft-delete files and record the ``copies`` in another archive that hold their dates."""
        copy_paths = {day: [copy.path for copy in copies.get(day, ())] for day in files}
        self._record(
            files, {day: {"copies": copy_paths[day], "retired": True} for day in files}
        )

    def superseded_files(self) -> list[str]:
        """List the replaced and retired files that still exist in storage."""
        return sorted(
            f"{self.root}/{file.path}"
            for entry in self.history().values()
            for file in self._still_there(entry.superseded)
        )

    def _write(self, lines: DataFrame, base_path: str) -> None:
        write_text(
            lines, base_path, partition_columns(col("log_date")), self.compression
        )

    def _record(self, superseded: Files, changes: dict[date, dict]) -> None:
        version = self.version()
        history = self.history(version)
        for day in superseded.keys() | changes.keys():
            entry = history.get(day, DateHistory())
            files = self._still_there(entry.superseded).union(superseded.get(day, ()))
            history[day] = entry._replace(superseded=files, **changes.get(day, {}))
        if superseded or changes:
            record = {
                str(day): entry._replace(superseded=sorted(entry.superseded))
                for day, entry in history.items()
            }
            self._journal.write(version + 1, record)

    def _list(self, folders: Iterable[str]) -> set[FileStatus]:
        listings = (
            filesystem.list_files(self.spark, self.root, folder) for folder in folders
        )
        return set().union(*listings)

    def _still_there(self, files: Iterable[FileStatus]) -> set[FileStatus]:
        return self._list(
            {file.path.rpartition("/")[0] for file in files}
        ).intersection(files)

    def _current(self, day: date, entry: DateHistory) -> list[FileStatus]:
        revision_folders = (
            [f"{entry.revision}/{day_folder(day)}"] if entry.revision else []
        )
        return sorted(
            self._list([self.layout.folder(day), *revision_folders]).difference(
                entry.superseded
            )
        )

    def _paths(self, dates: Iterable[date]) -> dict[date, list[str]]:
        """Return each date's input paths: its folder, or individual files if any are superseded."""
        history = self.history()

        def resolve_paths(day: date) -> list[str]:
            if day in history:
                return [file.path for file in self._current(day, history[day])]
            folder = self.layout.folder(day)
            return (
                [folder]
                if filesystem.exists(self.spark, f"{self.root}/{folder}")
                else []
            )

        return {day: resolve_paths(day) for day in dates}

    def _relative_path(self) -> Column:
        """Return the URL-encoded path of a line's source file, relative to the archive root."""
        root = filesystem.get_uri_path(self.spark, self.root)
        return substring_index("_metadata.file_path", f"{root}/", -1)

    def _scan(self, paths: list[str], numbered: bool) -> DataFrame:
        paths_by_base = defaultdict(list)
        for path in paths:
            revision = path.split("/")[:2] if path.startswith(_REVISIONS) else []
            paths_by_base["/".join([self.root, *revision])].append(
                filesystem.escape_glob(f"{self.root}/{path}")
            )
        columns = (
            ["log_date", "raw_line", "line_id"]
            if numbered
            else ["log_date", "raw_line"]
        )
        scans = []
        for base_path, input_paths in paths_by_base.items():
            if base_path == self.root and self.layout != PARTITIONED:
                df = self.spark.read.text(input_paths, recursiveFileLookup=True)
                log_date = self.layout.date_at(self._relative_path())
            else:
                df = self.spark.read.option("basePath", base_path).text(input_paths)
                log_date = F.expr(_PARTITION_DATE)
                # Spark discovers no partition columns when the folders contain no files.
                if "day" not in df.columns:
                    continue
            exprs = log_date, col("value"), F.expr(_READING_ORDER)
            scans.append(
                df.select(*(expr.alias(name) for name, expr in zip(columns, exprs)))
            )
        return reduce(
            DataFrame.union, scans or [self.spark.sql(_EMPTY_LINES_SQL).select(columns)]
        )
