"""Log parsing and data quality reports on the input lines."""

from pyspark.sql import DataFrame, SparkSession

from logwright.formats import LOOSE, TIMED_OR_EXTENDED
from logwright.models.templates import mine_line_templates
from logwright.operators import audits, health, parsing
from logwright.operators.mixed_formats import formats_by_server
from logwright.plans import inputs
from logwright.settings import Settings
from logwright.sources.datasets import read_dataset


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid access line into a typed request."""
    return inputs.requests(spark, data_dir).select(
        "line_id", *parsing.REQUEST_COLUMNS, "log_date"
    )


def reject_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dead letter per malformed access line, with the first matching rejection reason."""
    dead_letters_df = parsing.dead_letters_of(
        inputs.parsed_lines(spark, data_dir, times=False)
    )
    return dead_letters_df.select("line_id", "raw_line", "rejection_reason", "log_date")


def parse_custom_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format lines with a custom pattern that matches any token in numeric fields."""
    settings = Settings.from_mapping({"log_format": {"pattern": LOOSE.pattern}})
    parsed_df = parsing.parse_lines(
        read_dataset(spark, data_dir, "mixed_lines"), settings.log_format
    )
    return parsed_df.select("line_id", "rejection_reason", *parsing.REQUEST_COLUMNS)


def parse_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rejection rate and its severity for each date."""
    return health.parse_health(inputs.parsed_lines(spark, data_dir, times=False))


def rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each date's rejection reasons, most frequent first."""
    return health.rejection_breakdown(inputs.parsed_lines(spark, data_dir, times=False))


def failure_modes_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute rejected lines to log collection or the application, per server and date."""
    return health.failure_modes_by_server(
        inputs.parsed_lines(spark, data_dir, times=False)
    )


def rejection_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each date's rejection rate with the preceding week's baseline."""
    return health.rejection_rate_alerts(parse_health(spark, data_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, future-dated and duplicate requests per date and server."""
    return health.delivery_audit(inputs.parsed_lines(spark, data_dir))


def detect_log_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the log formats used per server and date to reveal format changes."""
    return formats_by_server(read_dataset(spark, data_dir, "mixed_lines"))


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover requests from stored dead letters by accepting referrer and user agent fields."""
    dead_letters_df = read_dataset(spark, data_dir, "stored_rejects")
    replayed_df = audits.replay_dead_letters(dead_letters_df, TIMED_OR_EXTENDED)
    return replayed_df.drop("method", "status_category", "window_start")


def dead_letter_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine recurring text templates from rejected lines and stored dead letters."""
    rejected_df = parsing.get_rejected_lines(
        inputs.parsed_lines(spark, data_dir, times=False)
    )
    return mine_line_templates(
        rejected_df, read_dataset(spark, data_dir, "stored_rejects")
    )
