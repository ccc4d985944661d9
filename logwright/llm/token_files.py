"""Write and read a corpus as a single compressed stream of token ids.

The stream is split at document boundaries into self-contained ``range_coder`` blocks. Each block
is stored as a Parquet row along with its documents' ids and lengths. This lets Spark commit the
files safely on any file system, and lets readers locate a document without decoding any blocks.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from logwright.llm.corpus import doc_id, text_or_empty
from logwright.llm.range_coder import CorruptBlock, decode_block, encode_block
from logwright.llm.tasks import (
    Batches,
    rebatch_by_size,
    map_batches,
    lengths_to_offsets,
    pack,
)
from logwright.llm.tokens import Vocabulary

_BLOCK_SCHEMA = (
    "offset LONG, n_tokens LONG, doc_ids ARRAY<LONG>, lengths ARRAY<LONG>, block BINARY"
)
# Rows are large and already compressed, so use small row groups and disable Parquet compression.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, block_bytes: int = 6 << 20
) -> None:
    """Tokenize all documents and write them to a new directory in ``doc_id`` order.

    Each block encodes about ``block_bytes`` of text. A null or empty text is encoded as just the
    end-of-document id. All rows are written, including duplicates. Null ids sort last, and rows
    with the same id are ordered by text hash.
    """

    def encode_blocks(batches: Batches) -> Batches:
        offset = 0
        for batch in rebatch_by_size(batches, "text", block_bytes):
            token_ids, offsets = vocabulary.encode(batch["text"])
            row = {
                "offset": [offset],
                "n_tokens": [len(token_ids)],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["doc_id"]
                ),
                "lengths": [np.diff(offsets)],
                "block": [encode_block(token_ids, vocabulary.size)],
            }
            yield pa.record_batch(row)
            offset += len(token_ids)

    texts = docs.select(doc_id(), text_or_empty())
    ordered = texts.orderBy(col("doc_id").asc_nulls_last(), xxhash64("text"))
    blocks = map_batches(ordered, encode_blocks, _BLOCK_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    blocks.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    Token ids are little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    blocks = spark.read.schema(f"{_BLOCK_SCHEMA}, part INT").parquet(path)
    partition_sizes = dict(
        sorted(blocks.groupBy("part").agg(F.sum("n_tokens")).collect())
    )
    partition_offsets = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )

    def decode_blocks(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            token_ids = decode_block(row["block"].as_py())
            offsets = lengths_to_offsets(row["lengths"].values)
            if offsets[-1] != len(token_ids):
                raise CorruptBlock(
                    "a token block does not match the lengths of its documents"
                )
            start = partition_offsets[row["part"].as_py()] + row["offset"].as_py()
            documents = {
                "doc_id": row["doc_ids"].values,
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack(token_ids, offsets),
            }
            yield pa.record_batch(documents)

    return map_batches(
        blocks, decode_blocks, "doc_id LONG, start LONG, n_tokens LONG, ids BINARY"
    )
