"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = """
    row identity salt lines words size copies draw target kept score prediction fingerprint leader
    rank_no removed n_words ids block shard entry_key Start `dotted.name`
""".split()


def generate_text(seed: int, num_words: int, per_line: int = 8) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "é"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, num_words, per_line)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(doc_id: int | None, text: str | None, lang="xx", source="web") -> Row:
    return Row(
        doc_id=doc_id,
        text=text,
        lang=lang,
        source=source,
        n_chars=text and len(text) or 0,
    )


def documents(spark: SparkSession, rows: list, clashing: bool = False) -> DataFrame:
    """Build a corpus DataFrame from Rows or plain strings, using a string's index as its id."""
    rows = [
        row if isinstance(row, Row) else make_document(i, row)
        for i, row in enumerate(rows)
    ]
    schema = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
    extra_cols = (
        lit("extra").alias(name.strip("`")) for name in CLASHING_NAMES if clashing
    )
    return spark.createDataFrame(rows, schema).coalesce(3).select("*", *extra_cols)


def sort_rows(rows) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_ROWS = [
    make_document(-5, generate_text(1, 90)),
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\n\r\x0b\x0c \n"),
    make_document(4, generate_text(1, 90), lang=None, source=None),
    make_document(5, generate_text(2, 70)),
    make_document(5, generate_text(2, 70)),
    make_document(6, generate_text(3, 60), source="books"),
    make_document(6, generate_text(4, 60), source="books"),
    make_document(None, generate_text(5, 50)),
    make_document(None, None, None, None),
    make_document(7, generate_text(6, 30_000, per_line=11), source="Ärchive"),
    make_document(8, "x" * 20_000),
    make_document(9, "again " * 400),
    make_document(10, "12 34 !! ?? 56"),
    make_document(
        11, "Ünï\u00a0code 字 🙂 a\x00b \x1c \x85 İ\u2028K\r\nline <|endoftext|>"
    ),
    make_document(2**62, generate_text(3, 60) + "\n" + generate_text(7, 20)),
]
