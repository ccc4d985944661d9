"""Ad hoc SQL on the raw archive, for questions that the stored metrics cannot answer."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from logwright.operators.parsing import (
    parse_lines,
    get_rejected_lines,
    get_valid_requests,
)
from logwright.settings import Settings
from logwright.sources.archive import RawArchive


def query_archive(
    archive: RawArchive,
    sql: str,
    settings: Settings = Settings(),
    dates: Iterable[date] | None = None,
) -> DataFrame:
    """Run ``sql`` against the archive through the ``requests`` and ``rejected_lines`` temp views.

    No data is preloaded, and filtering on ``log_date`` prunes the other date partitions.
    """
    parsed_df = parse_lines(
        archive.read(dates), settings.log_format, settings.window_size_hours
    )
    get_valid_requests(parsed_df).createOrReplaceTempView("requests")
    get_rejected_lines(parsed_df).createOrReplaceTempView("rejected_lines")
    return archive.spark.sql(sql)
