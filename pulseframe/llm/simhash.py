"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has a bit set where more than half of the document's word shingles
have it set in their 64-bit hash. Fingerprints within the radius are found through
a covering family of bit masks: every bit position gets a random vector of
``radius + 1`` bits, and each non-zero vector ``v`` gives one mask, of the positions
whose vector has an odd product with ``v``. The vectors of ``radius`` differing
positions always leave some ``v`` whose products with them are all even, so that
mask hides every difference and the pair collides in its table. No pair is missed.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.components import connected_components
from pulseframe.llm.storage import Scratch, sized
from pulseframe.sources.tables import table_path

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Largest bucket whose members are compared with each other in one task.
BUCKET_LIMIT = 8192
_HASHES_AT_ONCE = 1 << 18
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint; zero for a text without words. Shorter texts are one shingle."""
    # bytes.split() parts at the six ASCII white-space characters only.
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    count = max(1, len(tokens) - words + 1)
    starts = [0, *ends[: count - 1].tolist()]
    stops = (ends[min(words, len(tokens)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(BITS, np.int64)
    for first in range(0, count, _HASHES_AT_ONCE):
        part = zip(starts[first : first + _HASHES_AT_ONCE], stops[first : first + _HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in part], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > count).tobytes(), "big")


def with_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` for every row of ``docs(doc_id, text)``; ``bits`` is the fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        compute, "doc_id long, bits long"
    )


def covering_masks(radius: int = MAX_DISTANCE, seed: int = 7) -> list[int]:
    """``2 ** (radius + 1) - 1`` masks; any two values within ``radius`` bits agree under one of them."""
    rng = random.Random(seed)
    vectors = [rng.randrange(1, 1 << (radius + 1)) for _ in range(BITS)]
    return [
        sum(1 << bit for bit, vector in enumerate(vectors) if (vector & v).bit_count() & 1)
        for v in range(1, 1 << (radius + 1))
    ]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _forest(bits: np.ndarray, nodes: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect the members of one bucket as all links within the radius would."""
    waiting = np.arange(len(bits))
    while len(waiting):
        border, waiting = [waiting[0]], waiting[1:]
        while border and len(waiting):
            at = border.pop()
            near = np.bitwise_count(bits[waiting] ^ bits[at]) <= radius
            for found in waiting[near].tolist():
                border.append(found)
                yield int(nodes[at]), int(nodes[found])
            waiting = waiting[~near]


def _links_in_buckets(buckets: DataFrame, radius: int) -> DataFrame:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [
                link
                for bits, nodes in zip(batch["bits"], batch["nodes"])
                for link in _forest(np.asarray(bits, np.int64).view(np.uint64), np.asarray(nodes), radius)
            ]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return buckets.mapInPandas(search, "a long, b long")


def _flipped(values: DataFrame, reach: int) -> DataFrame:
    """Every value that differs from one of ``values`` in at most ``reach`` bits."""
    flips = [sum(1 << bit for bit in chosen) for n in range(reach + 1) for chosen in combinations(range(BITS), n)]
    listed = F.from_json(F.lit(str([_signed(flip) for flip in flips])), "array<bigint>")
    return values.select("bits", "node", F.explode(listed).alias("flip")).select(
        "node", F.col("bits").bitwiseXOR(F.col("flip")).alias("midpoint")
    )


def _links_through_midpoints(values: DataFrame, radius: int) -> DataFrame:
    """Links among very many similar fingerprints, at a cost linear in their number.

    Two values within the radius have a midpoint within half the radius of each, and all values
    that share a midpoint are within the radius of each other, so each links to the smallest.
    """
    centres = _flipped(values, radius // 2).groupBy("midpoint").agg(F.min("node").alias("b"))
    return (
        _flipped(values, radius - radius // 2)
        .join(centres, "midpoint")
        .filter("node <> b")
        .select(F.col("node").alias("a"), "b")
        .distinct()
    )


def fingerprint_links(values: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``(a, b)`` that connect distinct ``values(bits, node)`` as all pairs within ``radius`` would."""
    masks = F.array(*[F.lit(_signed(mask)) for mask in covering_masks(radius)])
    tables = values.select("bits", "node", F.posexplode(masks).alias("mask", "pattern")).select(
        F.xxhash64("mask", F.col("bits").bitwiseAND(F.col("pattern"))).alias("bucket"), "bits", "node"
    )
    sizes = tables.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    crowded = sized(sizes.filter(F.col("n") > bucket_limit).select("bucket"))
    buckets = (
        tables.join(crowded, "bucket", "left_anti")
        .groupBy("bucket")
        .agg(F.collect_list("bits").alias("bits"), F.collect_list("node").alias("nodes"))
        .filter(F.size("nodes") > 1)
        .select("bits", "nodes")
    )
    many = tables.join(crowded, "bucket", "left_semi").select("bits", "node").distinct()
    return _links_in_buckets(buckets, radius).unionByName(_links_through_midpoints(many, radius))


def near_duplicate_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """``(doc_id, bits, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents link when their fingerprints differ in at most ``radius`` bits; ``component_id`` is the
    smallest id reachable over links. Null and wordless texts have fingerprint zero. Rows with a null
    id belong to the group of their fingerprint but neither name nor connect groups; their component
    is null if nobody else has their fingerprint.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    marked = scratch.keep(with_fingerprints(docs, words), "fingerprints")
    values = scratch.keep(
        marked.filter("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("node")), "values"
    )
    joined = connected_components(fingerprint_links(values, radius, bucket_limit), scratch)
    groups = values.join(joined, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "bits", "left").select("doc_id", "bits", "component_id")


def keep_one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with the smallest id of each near-duplicate group only.

    Rows that repeat an id count as one document. Rows with a null id cannot stand for a group and stay.
    """
    groups = near_duplicate_groups(docs, words, radius)
    first = groups.filter("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.filter("doc_id IS NULL"))


def run_document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
