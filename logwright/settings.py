"""Job settings, read from a TOML, JSON or YAML file. ``settings.example.toml`` shows them all."""

import json
import tomllib
from dataclasses import dataclass, field, fields
from datetime import date
from pathlib import Path
from typing import Any

from logwright.formats import BUILT_IN_FORMATS, TIMED, LineFormat
from logwright.operators.clients import TOP_CLIENTS
from logwright.operators.configured import STANDARD_MEASURES, Measure
from logwright.sources.layout import PARTITIONED, Layout


@dataclass(frozen=True)
class Retention:
    """Retention periods for raw logs, dead letters and hourly metrics."""

    raw_log_days: int = 90
    dead_letter_days: int = 30
    hourly_metric_years: int = 2

    def __post_init__(self) -> None:
        if min(self.raw_log_days, self.dead_letter_days, self.hourly_metric_years) < 0:
            raise ValueError("retention periods cannot be negative")


@dataclass(frozen=True)
class DatabaseSettings:
    """A JDBC target. The password is read from the environment variable ``password_variable``."""

    url: str
    user: str | None = None
    password_variable: str | None = None
    metrics_table: str = "hourly_metrics"
    daily_table: str = "daily_metrics"
    rejected_table: str = "rejected_logs"
    ranking_table: str = "top_ips"
    connections: int = 8


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for one archive in a multi-archive load, at ``prefix`` under the shared root."""

    prefix: str
    layout: Layout = PARTITIONED
    log_format: LineFormat = TIMED


@dataclass(frozen=True)
class Settings:
    """Source, parsing, aggregation and sink settings for a job."""

    archive: str | None = None
    layout: Layout = PARTITIONED
    archives: tuple[ArchiveSettings, ...] = ()
    cold_archive: str | None = None
    warehouse: str | None = None
    catalog_schema: str | None = None
    batch_date: date | None = None
    window_size_hours: int = 1
    top_clients: int = TOP_CLIENTS
    # One day plus an hour on each side, so a file's on-time lines can arrive in any order.
    alert_wait_minutes: int = 26 * 60
    log_format: LineFormat = TIMED
    aggregations: tuple[Measure, ...] = STANDARD_MEASURES
    retention: Retention = Retention()
    database: DatabaseSettings | None = None
    spark: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name in ("window_size_hours", "top_clients", "alert_wait_minutes"):
            value = getattr(self, name)
            if not isinstance(value, int) or value < 1:
                raise ValueError(
                    f"{name} must be a positive whole number, not {value!r}"
                )

    @classmethod
    def from_mapping(cls, values: dict[str, Any]) -> "Settings":
        """Validate a mapping and build settings. Raises ``ValueError`` for unknown options."""
        return _build_settings(cls, values)

    @classmethod
    def from_file(cls, path: str | Path) -> "Settings":
        """Load a settings file, inferring the format from its extension. YAML requires PyYAML."""
        path = Path(path)
        text = path.read_text(encoding="utf-8")
        if path.suffix in (".yaml", ".yml"):
            try:
                import yaml
            except ImportError as error:
                raise ValueError(
                    "YAML settings need PyYAML; use TOML or JSON instead"
                ) from error
            return cls.from_mapping(yaml.safe_load(text))
        return cls.from_mapping(
            json.loads(text) if path.suffix == ".json" else tomllib.loads(text)
        )


def _build_settings(cls: type, values: dict[str, Any]) -> Any:
    parsers = {
        "batch_date": lambda day: (
            None if day == "yesterday" else date.fromisoformat(str(day))
        ),
        "layout": Layout,
        "log_format": _line_format,
        "archives": lambda items: tuple(
            _build_settings(ArchiveSettings, item) for item in items
        ),
        "aggregations": lambda items: tuple(
            _build_settings(Measure, item) for item in items
        ),
        "retention": lambda section: _build_settings(Retention, section),
        "database": lambda section: _build_settings(DatabaseSettings, section),
    }
    parsed_values = {
        name: parsers[name](values[name]) for name in parsers if name in values
    }
    try:
        return cls(**values | parsed_values)
    except TypeError as error:
        allowed = ", ".join(item.name for item in fields(cls))
        raise ValueError(
            f"{cls.__name__} takes {allowed}, but got {', '.join(values)}"
        ) from error


def _line_format(value: str | dict[str, Any]) -> LineFormat:
    """Parse a built-in format name or a section with a ``pattern`` (a verbose regex by default)."""
    if isinstance(value, dict):
        return _build_settings(
            LineFormat, {"name": "configured", "verbose": True} | value
        )
    if value not in BUILT_IN_FORMATS:
        raise ValueError(
            f"unknown log format {value!r}; choose from {', '.join(BUILT_IN_FORMATS)}"
        )
    return BUILT_IN_FORMATS[value]
