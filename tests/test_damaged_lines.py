"""Check that synthetic, randomly corrupted lines parse exactly as in the reference SQL."""

import random

import pyarrow.parquet as pq
import pytest

from logwright.plans import metrics, metrics_sql, parsing, parsing_sql
from tests.comparison import assert_same_table, run_sql
from tests.samples import DAY, LINES_SCHEMA, make_arrow_table

NOISE_CHARS = '0123456789059 \t\xa0\u2028\x1f\x00"[]{}:/.,+-?eEZaFé٣\\'


def damaged(text: str, rng: random.Random) -> str:
    for _ in range(rng.choice([1, 1, 2, 4])):
        position = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", *NOISE_CHARS])
        text = text[:position] + inserted + text[position + rng.randrange(2) :]
    return text


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory) -> str:
    rng = random.Random(6)
    output_dir = tmp_path_factory.mktemp("damaged")
    source_lines = pq.read_table(data_root / "sf0.01" / "mixed_lines.parquet")[
        "raw_line"
    ].drop_null()
    corrupted_lines = (
        damaged(text, rng) for text in rng.choices(source_lines.to_pylist(), k=30_000)
    )
    table = make_arrow_table(
        ((line_id, DAY, "web", text) for line_id, text in enumerate(corrupted_lines)),
        LINES_SCHEMA,
    )
    for name in ("access_lines", "mixed_lines"):
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (parsing.parse_requests, parsing_sql.PARSE_REQUESTS),
        (parsing.reject_lines, parsing_sql.REJECT_LINES),
        (parsing.parse_custom_pattern, parsing_sql.PARSE_CUSTOM_PATTERN),
        (parsing.detect_log_formats, parsing_sql.DETECT_LOG_FORMATS),
        (metrics.multi_format_metrics, metrics_sql.MULTI_FORMAT_METRICS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql_on_corrupted_lines(spark, data_dir, query, sql):
    assert_same_table(query(spark, data_dir), run_sql(sql, data_dir))
