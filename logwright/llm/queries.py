"""Named queries that take ``(spark, data_dir)`` and run one operator over a whole table.

Each reads ``documents.parquet`` or ``embeddings.parquet`` from ``data_dir``. Where an operator
returns text, spans or token ids, its query returns digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from logwright import filesystem
from logwright.llm.corpus import normalize_whitespace
from logwright.llm.language import identify_languages, is_held_out, train_language_model
from logwright.llm.line_dedup import dedup_lines
from logwright.llm.mixing import MixConfig, plan_mix
from logwright.llm.neighbours import build_index, search_index
from logwright.llm.packing import pack_documents
from logwright.llm.quality import score_quality
from logwright.llm.secret_scan import SECRET_FORMATS, HEURISTIC_KIND, scan_secrets
from logwright.llm.simhash import simhash_groups
from logwright.llm.substring_dedup import dedup_substrings
from logwright.llm.token_files import read_token_files, write_token_files
from logwright.llm.tokens import Vocabulary
from logwright.workspace import new_temp_path

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.0, max_repeats=3)
END_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
STORAGE_TOKENIZER = "word_bpe_49k.json"

_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    A single small file has one row group and would run on one core, so it is repartitioned.
    """
    path = f"{data_dir}/documents.parquet"
    docs = spark.read.parquet(path)
    if (
        len(docs.inputFiles()) == 1
        and filesystem.get_directory_size(spark, path) <= _ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def with_ids_checksum(df: DataFrame) -> DataFrame:
    """Replace the binary ``ids`` column with its checksum, ``ids_crc32``."""
    return df.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line runs of three lines or over 50 words, keeping the first occurrence."""
    return dedup_lines(read_documents(spark, data_dir))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through range-coded token files and checksum each document's ids."""
    path = new_temp_path(spark, "token-files")
    vocabulary = Vocabulary.load(STORAGE_TOKENIZER, END_ID)
    write_token_files(read_documents(spark, data_dir), path, vocabulary)
    return with_ids_checksum(read_token_files(spark, path))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-format matches."""
    format_matches = F.filter(
        "findings", lambda finding: finding["kind"] != HEURISTIC_KIND
    )
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(_count_findings(kind).alias(f"n_{kind}") for kind in SECRET_FORMATS),
        sha2(_format_spans(format_matches), 256).alias("base_sha256"),
        _format_spans(col("findings")).alias("spans"),
        array_max("findings.guess_bits").alias("max_guess_bits"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 35-word windows and hash the remaining text."""
    cleaned = dedup_substrings(read_documents(spark, data_dir), window=35)
    return cleaned.withColumn(
        "kept_sha256", sha2(normalize_whitespace(col("text")), 256)
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 5, 2, 1."""
    plan = plan_mix(read_documents(spark, data_dir), TRAINING_MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of each embedding whose id is a multiple of 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search_index(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHashes of 4-word shingles and group documents linked by Hamming distance <= 4."""
    groups = simhash_groups(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, language reference distances and ``kept`` flag."""
    return score_quality(read_documents(spark, data_dir))


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, grouping related documents together."""
    vocabulary = Vocabulary.load(PACKING_TOKENIZER, END_ID)
    return with_ids_checksum(
        pack_documents(read_documents(spark, data_dir), vocabulary, 2048)
    )


def _count_findings(kind: str) -> Column:
    return size(F.filter("findings", lambda finding: finding["kind"] == kind)).cast(
        "long"
    )


def _format_spans(findings: Column) -> Column:
    spans = transform(
        findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
    )
    return array_join(spans, ",")
