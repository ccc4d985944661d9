"""Partition layouts that map dates to archive folder paths."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws

from logwright.functions.text import byte_slice

_DIGITS = {"year": 4, "month": 2, "day": 2}
_FOLDER_NAME = r"[A-Za-z0-9][\w=.-]*"


@dataclass(frozen=True)
class Layout:
    """A path template with zero-padded ``{year}``, ``{month}`` and ``{day}`` placeholders."""

    template: str = "year={year}/month={month}/day={day}"

    def __post_init__(self) -> None:
        if sorted(re.findall(r"\{(.*?)\}", self.template)) != sorted(_DIGITS):
            raise ValueError(
                f"the layout {self.template!r} must name year, month and day once each"
            )
        if not re.fullmatch(
            f"{_FOLDER_NAME}(/{_FOLDER_NAME})*", self._filled("0"), re.ASCII
        ):
            raise ValueError(
                f"the layout {self.template!r} must consist of plain folder names"
            )

    @property
    def glob(self) -> str:
        """A glob pattern that matches every date folder."""
        return self._filled("[0-9]")

    def folder(self, day: date) -> str:
        """Return the folder path for a date."""
        return self.template.format(
            year=f"{day.year:04d}", month=f"{day:%m}", day=f"{day:%d}"
        )

    def date_of(self, folder: str) -> date | None:
        """Parse the date from a folder matching ``glob``, or return ``None`` if it is invalid."""
        try:
            return date(
                *(int(folder[start : start + width]) for start, width in self._fields())
            )
        except ValueError:
            return None

    def date_at(self, path: Column) -> Column:
        """Like ``date_of``, but for a column of paths that start with a date folder."""
        fields = (byte_slice(path, start + 1, width) for start, width in self._fields())
        return concat_ws("-", *fields).try_cast("date")

    def _filled(self, digit: str, **others: str) -> str:
        return self.template.format_map(
            {name: digit * n for name, n in _DIGITS.items()} | others
        )

    def _fields(self) -> list[tuple[int, int]]:
        """Return the offset and width of the year, month and day in a folder path."""
        return [
            (self._filled("0", **{name: "#"}).index("#"), n)
            for name, n in _DIGITS.items()
        ]


# The Hive-style layout that Spark writes and uses for partition discovery.
PARTITIONED = Layout()
