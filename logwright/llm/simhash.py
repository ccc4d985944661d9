"""Detect near-duplicate documents with SimHash.

Documents with the same fingerprint share a graph node. ``byte_index`` finds edges between nodes
within a small Hamming distance, and the connected components are the near-duplicate groups.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, xxhash64

from logwright.llm.byte_index import find_near_duplicate_edges
from logwright.llm.corpus import identity, pack_row, text_bytes
from logwright.llm.skew import join_salted_lookup, with_salted_aggregate
from logwright.llm.tasks import Batches, map_batches
from logwright.operators.components import connected_components
from logwright.operators.ranking import top_per_group
from logwright.workspace import materialize

_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bitwise majority of its word shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` (as a long) and ``component_id``.

    The component id is the smallest id reachable over edges with a Hamming distance of at most
    ``max_distance``. Null texts and texts with no words have fingerprint zero and are matched like
    any other. All rows are returned, including duplicates. Rows with null ids are also matched, but
    ``component_id`` is null only if the component has no other id.
    """
    return _with_component_representative(
        _compute_fingerprints(docs, shingle_words), max_distance
    ).selectExpr(
        "IF(identity.unnamed, NULL, identity.id) AS doc_id",
        "fingerprint",
        "IF(leader.unnamed, NULL, leader.id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per ``simhash_groups`` component, choosing a row with the smallest id."""
    clustered = _with_component_representative(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    duplicate_ids = clustered.filter("identity != leader").select("identity").distinct()
    rows = docs.select(pack_row(), identity())
    deduplicated = top_per_group(
        rows, ["identity"], [xxhash64(col("row").cast("string"))], 1
    )
    return deduplicated.join(duplicate_ids, "identity", "left_anti").select("row.*")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_texts(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            column = pa.array(fingerprints, pa.int64())
            yield pa.record_batch(
                {"identity": batch["identity"], "fingerprint": column}
            )

    texts = docs.select(identity(), text_bytes())
    schema = (
        f"identity {texts.schema['identity'].dataType.simpleString()}, fingerprint LONG"
    )
    return materialize(map_batches(texts, hash_texts, schema))


def _with_component_representative(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Add each component's minimum identity as ``leader``. Equal fingerprints share a node."""
    fingerprint_stats = fingerprints.groupBy("fingerprint").agg(
        F.min("identity"), count("*")
    )
    nodes = materialize(fingerprint_stats.toDF("fingerprint", "first", "rows"))
    edges = find_near_duplicate_edges(nodes.select("fingerprint"), max_distance)
    roots = connected_components(edges, _with_salted_minimum)
    roots = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    members = nodes.join(roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR rows > 1"
    )
    members = materialize(members.withColumn("root", coalesce("root", "fingerprint")))
    representatives = _with_salted_minimum(members, ["root"], "first", "leader").select(
        "fingerprint", "leader"
    )
    joined = join_salted_lookup(
        fingerprints, representatives, "fingerprint", ["identity"]
    )
    return joined.withColumn("leader", coalesce("leader", "identity"))


def _with_salted_minimum(
    rows: DataFrame, group: list[str], value: str, name: str, *_
) -> DataFrame:
    return with_salted_aggregate(
        rows, group, F.min, col(value), name, spread_by=[value]
    )
