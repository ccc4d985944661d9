"""Ingest delivered log files: validate, deduplicate, and write valid files to the raw archive."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    expr,
    isnull,
    lit,
    timestamp_micros,
    when,
)

from logwright.formats import TIMED, LineFormat
from logwright.functions.clock import utc_date
from logwright.functions.pruning import is_in_dates
from logwright.operators.parsing import parse_lines
from logwright.schemas import TableSpec
from logwright.sinks.table import Snapshot
from logwright.sinks.warehouse import Warehouse
from logwright.sources import deliveries as files
from logwright.sources.archive import RawArchive
from logwright.workspace import materialize, run_concurrently, write_and_read

log = logging.getLogger(__name__)

# Possible outcomes for a readable delivery, in evaluation order.
WRONG_FORMAT = "wrong_format"
DUPLICATE = "duplicate"
REPLACED = "replaced"
ARCHIVED = "archived"

_DELIVERY_COLUMNS = {
    "file_id": "BIGINT",
    "object_key": "STRING",
    "delivered_at": "TIMESTAMP",
}
_INSPECTION_COLUMNS = {
    "delivery_date": "DATE",
    "log_date": "DATE",
    "digest": "BINARY",
    "defect": "STRING",
    "line_count": "BIGINT",
    "valid_lines": "BIGINT",
}
DELIVERY_LEDGER = TableSpec(
    "deliveries",
    _DELIVERY_COLUMNS | _INSPECTION_COLUMNS | {"outcome": "STRING"},
    date_column="delivery_date",
    folder_per_date=False,
)
QUARANTINED_FILES = TableSpec(
    "quarantine/deliveries",
    _DELIVERY_COLUMNS
    | {"body": "BINARY", "delivery_date": "DATE", "outcome": "STRING"},
    date_column="delivery_date",
    folder_per_date=False,
)


def inspect_files(deliveries: DataFrame, line_format: LineFormat = TIMED) -> DataFrame:
    """Return per-file metadata for each delivery: date, digest, line counts and any ``defect``.

    Bodies are read once and never shuffled: lines are counted in the task that split them.
    """
    with_metadata = deliveries.withColumns(
        {
            "delivery_date": utc_date("delivered_at"),
            "log_date": files.key_date(),
            "digest": files.content_digest(),
            "defect": files.defect(),
        }
    )
    metadata_cols = [name for name in with_metadata.columns if name != "body"]
    readable_lines = when(isnull("defect"), files.body_lines())
    lines = with_metadata.select(
        *metadata_cols, explode_outer(readable_lines).alias("raw_line")
    )
    counts = (
        parse_lines(lines, line_format, times=False)
        .groupBy(*metadata_cols)
        .agg(
            expr("IF(defect IS NULL, count(raw_line), NULL) AS line_count"),
            expr(
                "IF(defect IS NULL, count_if(rejection_reason IS NULL), NULL) AS valid_lines"
            ),
        )
    )
    return counts.withColumn(
        "defect", expr(f"IF(valid_lines = 0, '{WRONG_FORMAT}', defect)")
    )


def assign_outcomes(inspected: DataFrame) -> DataFrame:
    """Add ``outcome``, keeping the earliest delivery per digest and then the latest per object key.

    The selected rows are found by aggregation and joined back on their unique id, so many
    duplicates of one file do not cause skew.
    """
    earliest = expr("min(struct(delivered_at, file_id, object_key)) AS first")
    originals = (
        inspected.filter("defect IS NULL")
        .groupBy("digest")
        .agg(earliest)
        .select("first.*")
    )
    latest_file_id = expr("max(struct(delivered_at, file_id)).file_id AS file_id")
    latest_per_key = originals.groupBy("object_key").agg(latest_file_id)
    return (
        inspected.join(
            originals.selectExpr("file_id", "true AS original"), "file_id", "left"
        )
        .join(latest_per_key.selectExpr("file_id", "true AS newest"), "file_id", "left")
        .selectExpr(
            *inspected.columns,
            f"""CASE WHEN defect IS NOT NULL THEN defect
                     WHEN newest THEN '{ARCHIVED}'
                     WHEN original THEN '{REPLACED}'
                     ELSE '{DUPLICATE}' END AS outcome""",
        )
    )


def ingest(
    deliveries: DataFrame,
    archive: RawArchive,
    warehouse: Warehouse,
    line_format: LineFormat = TIMED,
) -> DataFrame:
    """Sync the archive with ``deliveries``, the full delivery history, and return the ledger.

    Only deliveries missing from the ledger are inspected. Affected dates are first marked as
    pending in the ledger and the new outcomes are committed last, so a run that fails midway is
    safe to retry.

    Raises ``ValueError`` if another writer has archived files for an affected date, because a
    later delivery can make this job overwrite that entire date.
    """
    ledger = warehouse.table(DELIVERY_LEDGER)
    existing = ledger.read()
    unprocessed = deliveries.join(existing, "file_id", "left_anti")
    if (since := _get_earliest_delivery_time(unprocessed)) is None:
        log.info("intake: no new deliveries")
        return existing

    incoming = materialize(
        inspect_files(_filter_delivered_since(unprocessed, since), line_format)
    )
    conflicts = _find_conflicting_deliveries(existing, incoming).withColumnRenamed(
        "outcome", "earlier"
    )
    resolved = materialize(
        assign_outcomes(materialize(conflicts.unionByName(incoming, True)))
    )
    unaffected = existing.join(resolved, "file_id", "left_anti")
    outcomes = resolved.unionByName(unaffected.withColumn("earlier", col("outcome")))
    changes = resolved.filter("outcome IS DISTINCT FROM earlier").selectExpr(
        "collect_set(delivery_date)",
        f"collect_set(log_date) FILTER (WHERE outcome = '{ARCHIVED}')",
        f"collect_set(log_date) FILTER (WHERE earlier = '{ARCHIVED}')",
    )
    delivery_dates, insert_dates, delete_dates = map(set, changes.first())
    unfinished_dates = _mark_dates_pending(
        ledger.snapshot(), archive, insert_dates | delete_dates
    )
    rewrite_dates = delete_dates | unfinished_dates
    entries = outcomes.filter(is_in_dates("delivery_date", delivery_dates))

    def stage_quarantine() -> Snapshot:
        rejected = _join_bodies(entries.filter(f"outcome != '{ARCHIVED}'"), deliveries)
        return (
            warehouse.table(QUARANTINED_FILES)
            .snapshot()
            .without(delivery_dates)
            .adding(rejected)
        )

    _, *staged = run_concurrently(
        warehouse.spark,
        lambda: _write_to_archive(outcomes, deliveries, archive, rewrite_dates),
        stage_quarantine,
        lambda: ledger.snapshot().replacing(entries).noting(unfinished=[]),
    )
    for snapshot in staged:
        snapshot.commit()
    log.info(
        "intake: added to %d dates and rewrote %d",
        len(insert_dates - rewrite_dates),
        len(rewrite_dates),
    )
    return ledger.read()


def extract_lines(selected: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return ``log_date`` and ``raw_line`` for selected inspected files, rebalanced by date."""
    bodies = _join_bodies(selected, deliveries).hint("rebalance", "log_date")
    return bodies.select("log_date", explode(files.body_lines()).alias("raw_line"))


def _find_conflicting_deliveries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return existing deliveries whose outcome can affect, or be affected by, an incoming one.

    Duplicate and defective files never change outcome. An incoming delivery with the same digest
    can turn an original into a duplicate. Either that or an incoming delivery with the same object
    key can change which file is the latest for the key.
    """
    originals = existing.filter(col("outcome").isin(ARCHIVED, REPLACED))
    valid = incoming.filter("defect IS NULL")
    digest_matches = originals.join(
        valid.select("digest").distinct(), "digest", "left_semi"
    )
    keys = (
        valid.select("object_key").union(digest_matches.select("object_key")).distinct()
    )
    return originals.join(keys, "object_key", "left_semi")


def _mark_dates_pending(
    ledger: Snapshot, archive: RawArchive, dates: set[date]
) -> set[date]:
    """Mark ``dates`` as pending in the ledger and return any left unfinished by a failed run."""
    claimed, unfinished = (
        set(map(date.fromisoformat, ledger.notes.get(name, ())))
        for name in ("claimed", "unfinished")
    )
    if conflicting_dates := (dates - claimed).intersection(archive.dates()):
        raise ValueError(
            f"{archive.root} has files of another writer for {min(conflicting_dates)}"
        )
    ledger.noting(
        claimed=sorted(map(str, claimed | dates)),
        unfinished=sorted(map(str, unfinished | dates)),
    ).commit()
    return unfinished


def _write_to_archive(
    outcomes: DataFrame,
    deliveries: DataFrame,
    archive: RawArchive,
    rewrite_dates: set[date],
) -> None:
    """Overwrite ``rewrite_dates`` in full and append newly archived files for all other dates."""
    archived = outcomes.filter(f"outcome = '{ARCHIVED}'")
    is_new = expr("NOT outcome <=> earlier")
    needs_rewrite = is_in_dates("log_date", rewrite_dates)
    archive.append(extract_lines(archived.filter(is_new & ~needs_rewrite), deliveries))
    if rewrite_dates:
        written_dates = archive.replace(
            extract_lines(archived.filter(needs_rewrite), deliveries)
        )
        archive.withdraw(archive.files(rewrite_dates.difference(written_dates)))


def _join_bodies(selected: DataFrame, deliveries: DataFrame) -> DataFrame:
    recent = _filter_delivered_since(deliveries, _get_earliest_delivery_time(selected))
    return recent.join(selected.drop("object_key", "delivered_at"), "file_id")


def _get_earliest_delivery_time(deliveries: DataFrame) -> int | None:
    return deliveries.selectExpr("min(unix_micros(delivered_at))").first()[0]


def _filter_delivered_since(
    deliveries: DataFrame, since_micros: int | None
) -> DataFrame:
    """Filter on ``delivered_at``, using predicate pushdown to avoid reading older file bodies."""
    since = timestamp_micros(lit(since_micros).cast("bigint"))
    return deliveries.filter(col("delivered_at") >= since)


def split_lines_and_report_invalid(
    deliveries: DataFrame, report_path: str
) -> DataFrame:
    """Split UTF-8 deliveries into numbered lines and list undecodable files at ``report_path``."""
    if invalid_count := write_and_read(
        files.undecodable_files(deliveries), report_path
    ).count():
        log.warning("%d files are not valid UTF-8; see %s", invalid_count, report_path)
    return files.split_files(deliveries)
