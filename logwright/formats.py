"""Log line formats, defined as regular expressions with a named group for each request field."""

import re
from dataclasses import dataclass

from logwright.functions.clock import PADDED_TIME
from logwright.functions.numbers import SHORT_SECONDS

# Required named groups. ``endpoint`` captures the whole request target, and
# ``response_time`` is in seconds.
FIELDS = ("ip", "timestamp", "method", "endpoint", "status", "bytes", "response_time")

# Tokenizes a pattern into escapes, character classes, group names, quantifiers and characters.
_REGEX_TOKEN = r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\(\?P<\w+>|\(\?P=\w+\)|\{[\d,]+\}|."
_WHITESPACE_OR_COMMENT = r"\s+|#[^\n]*"


@dataclass(frozen=True)
class LineFormat:
    """A log format, defined by a Python regex that must match the entire stripped line.

    Attributes:
        pattern: Regex with a ``(?P<name>...)`` group for each of ``FIELDS``; others are ignored.
        verbose: Ignore whitespace and ``#`` comments in the pattern, as with ``re.VERBOSE``.
        has_latency: False for the standard formats that have no ``response_time`` and log an
            empty response's size as a dash.
    """

    name: str
    pattern: str
    verbose: bool = False
    has_latency: bool = True

    def __post_init__(self) -> None:
        required = FIELDS if self.has_latency else FIELDS[:-1]
        missing = [field for field in required if field not in self.groups]
        if missing:
            raise ValueError(
                f"the pattern of {self.name!r} lacks the fields {', '.join(missing)}"
            )

    @property
    def groups(self) -> dict[str, int]:
        """Mapping of capture group names to their indices."""
        try:
            return dict(
                re.compile(self.pattern, re.VERBOSE if self.verbose else 0).groupindex
            )
        except re.error as error:
            raise ValueError(
                f"the pattern of {self.name!r} is malformed: {error}"
            ) from error

    @property
    def spark_pattern(self) -> str:
        """The pattern as a Java regex for Spark: anchored, Unicode-aware, with unnamed groups."""

        def translate_token(token: str) -> str:
            if token.startswith("(?P="):
                return rf"(?:\{self.groups[token[4:-1]]})"
            if token.startswith("(?P<"):
                return "("
            # Escape characters that are literals in Python but metacharacters in Java.
            if token.startswith("["):
                return "[" + re.sub(
                    r"(\\.)|[\[&]", lambda m: m[1] or "\\" + m[0], token[1:]
                )
            return r"\{" if token == "{" else token.replace("{,", "{0,")

        return rf"(?Ud)\A(?:{''.join(map(translate_token, self._tokens))})\z"

    @property
    def accepts_plain_lines(self) -> bool:
        """Whether this format is known to parse every line matching ``FAST_PATH_LINE_PATTERN``."""
        unanchored = "".join(self._tokens).removeprefix("^").removesuffix("$")
        return unanchored in (TIMED.pattern, LOOSE.pattern, TIMED_OR_EXTENDED.pattern)

    @property
    def _tokens(self) -> list[str]:
        skip_pattern = _WHITESPACE_OR_COMMENT if self.verbose else "(?!)"
        return re.findall(
            f"{skip_pattern}|({_REGEX_TOKEN})", self.pattern, re.DOTALL | re.ASCII
        )


# Regex fragments for an access-log line.
_ANONYMOUS_CLIENT = r"(?P<ip>\S+)\s+-\s+-\s+"
_ANY_CLIENT = r"(?P<ip>\S+)\s+\S+\s+\S+\s+"
_REQUEST = (
    r'\[(?P<timestamp>[^\]]+)\]\s+"(?P<method>\w+)\s+(?P<endpoint>\S+)\s+HTTP/[\d.]+"'
)
_RESPONSE = r"\s+(?P<status>\d{3})\s+(?P<bytes>\d+)"
_RESPONSE_OR_DASH = r"\s+(?P<status>\d{3})\s+(?P<bytes>\d+|-)"
_REFERRER_AND_AGENT = r'\s+"[^"]*"\s+"[^"]*"'
_SECONDS = r"\s+(?P<response_time>[\d.]+)"
_ANY_THREE_TOKENS = r"\s+(?P<status>\S+)\s+(?P<bytes>\S+)\s+(?P<response_time>\S+)"

# A well-formed line in the timed format: ASCII, single spaces and every field in range.
FAST_PATH_LINE_PATTERN = (
    rf'\A[!-~]+ - - \[{PADDED_TIME}\] "[A-Z]+ [!-~]+ HTTP/\d(?:\.\d)?"'
    rf" [1-5]\d\d \d{{1,18}} {SHORT_SECONDS}\z"
)

TIMED = LineFormat("timed", _ANONYMOUS_CLIENT + _REQUEST + _RESPONSE + _SECONDS)
LOOSE = LineFormat("loose", _ANONYMOUS_CLIENT + _REQUEST + _ANY_THREE_TOKENS)
EXTENDED = LineFormat(
    "extended",
    _ANONYMOUS_CLIENT + _REQUEST + _RESPONSE + _REFERRER_AND_AGENT + _SECONDS,
)
TIMED_OR_EXTENDED = LineFormat(
    "timed_or_extended",
    _ANONYMOUS_CLIENT + _REQUEST + _RESPONSE + f"(?:{_REFERRER_AND_AGENT})?" + _SECONDS,
)
COMMON = LineFormat(
    "common", _ANY_CLIENT + _REQUEST + _RESPONSE_OR_DASH, has_latency=False
)
COMBINED = LineFormat(
    "combined", COMMON.pattern + _REFERRER_AND_AGENT, has_latency=False
)

# Formats selectable by name in the settings. Loads require a latency for every request.
BUILT_IN_FORMATS = {
    fmt.name: fmt for fmt in (TIMED, LOOSE, EXTENDED, TIMED_OR_EXTENDED)
}
