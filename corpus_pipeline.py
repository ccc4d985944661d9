"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. Results
are materialized on shared storage, so losing an executor does not recompute earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from logwright import filesystem
from logwright.llm import queries
from logwright.llm.language import drop_unidentified, is_held_out, train_language_model
from logwright.llm.line_dedup import drop_repeated_lines
from logwright.llm.mixing import mix_sources
from logwright.llm.packing import pack_documents
from logwright.llm.simhash import drop_near_duplicates
from logwright.llm.tokens import Vocabulary
from logwright.workspace import new_temp_path, write_and_read


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier and drop documents that clearly match no corpus language."""
    return drop_unidentified(docs, train_language_model(docs.filter(~is_held_out())))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of consecutive lines and drop any documents left empty."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep the original ID."""
    return mix_sources(docs, queries.TRAINING_MIX)


def retrieval_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, with token IDs and a checksum per chunk."""
    vocabulary = Vocabulary.load(queries.PACKING_TOKENIZER, queries.END_ID)
    return pack_documents(docs, vocabulary, window=2048).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("source_mix", source_mix),
    ("retrieval_packing", retrieval_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``, deleting each stage's output once the next is written."""
    docs = queries.read_documents(spark, sf_dir)
    stale_paths = []
    for name, stage in STAGES:
        stage_path = new_temp_path(spark, name)
        docs = write_and_read(stage(spark, docs, sf_dir), stage_path)
        filesystem.delete_owned_paths(spark, stale_paths)
        stale_paths = [stage_path]
    return docs
