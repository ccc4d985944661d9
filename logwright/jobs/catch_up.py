"""Incremental load that detects dates with new, late or corrected files in the archive."""

import hashlib
import json
from collections.abc import Callable
from datetime import datetime

from logwright.filesystem import CommitLog
from logwright.jobs.load import RunReport, load_dates, never_stop
from logwright.settings import Settings
from logwright.sinks.base import Sink
from logwright.sources.archive import RawArchive


def catch_up(
    archive: RawArchive,
    sink: Sink,
    state_path: str,
    settings: Settings = Settings(),
    run_time: datetime | None = None,
    should_stop: Callable[[str], bool] = never_stop,
) -> RunReport:
    """Load only the dates whose files have changed since the last run.

    ``state_path`` stores a digest of each date's file names, sizes and modification times. Digests
    are computed before the load and saved after its final commit, so neither a crash nor a file
    arriving mid-run can make a later run skip data. A halted date is reported once, and again only
    when its files change.
    """
    commit_log = CommitLog(archive.spark, state_path)
    version = commit_log.version()
    previous_digests = commit_log.read(version)
    digests = {
        day: hashlib.sha256(json.dumps(files).encode()).hexdigest()
        for day, files in archive.files(archive.dates()).items()
    }
    changed_dates = [
        day for day in digests if previous_digests.get(str(day)) != digests[day]
    ]
    report = load_dates(archive, sink, changed_dates, settings, run_time, should_stop)
    if changed_dates:
        commit_log.write(
            version + 1, {str(day): digest for day, digest in digests.items()}
        )
    return report
