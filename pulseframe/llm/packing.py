"""Packing of tokenised documents into fixed-length sequences by cutting-stock column generation.

Documents are cut into full sequences and a remainder. The remainders' lengths, rounded
up to a small grain, form a histogram of fixed size, and a linear program over patterns
(sets of lengths that fit one sequence) finds how often to use each pattern. A knapsack
dynamic program prices new patterns until none can improve the program. Patterns are
used a whole number of times, what is left over is packed by decreasing length, and
every remainder finds its place from its rank among the remainders of its length. The
driver only ever sees the histogram.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.llm.storage import Scratch
from pulseframe.sources.tables import table_path

SEQUENCE_TOKENS = 1024
GRAIN = 16
END_ID = 0
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task int, size int, place long"


def _printable_bytes() -> dict[str, int]:
    """Byte behind each character of a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=4)
def _encoder(vocabulary: bytes) -> tiktoken.Encoding:
    """Encoder for the byte-level vocabulary of a tokenizer file; special strings are ordinary text."""
    parsed = json.loads(vocabulary)
    special = {token["content"] for token in parsed["added_tokens"]}
    to_byte = _printable_bytes()
    ranks = {
        bytes(to_byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _size_class(length: int, grain: int) -> int:
    return -(-length // grain)


def cut_documents(
    docs: DataFrame, vocabulary: bytes, capacity: int = SEQUENCE_TOKENS, grain: int = GRAIN, with_ids: bool = False
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every row of ``docs(doc_id, text)``.

    Each document's ids end with id 0, so a null or empty text is one piece of one token. ``size`` is
    the piece's length in grains and ``place`` its number among those of that size in its task.
    ``with_ids`` adds the token ids themselves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        task = TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        names = [part.split()[0] for part in PIECES.split(", ")]
        types = [pa.int64()] * 5 + [pa.int32(), pa.int32(), pa.int64()]
        for batch in batches:
            rows, pieces = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*encoder.encode_ordinary(text or ""), END_ID], "<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    size = _size_class(len(piece), grain)
                    rows.append((doc_id, start, len(piece), crc32(piece.tobytes()), len(ids), task, size, seen[size]))
                    seen[size] += 1
                    if with_ids:
                        pieces.append(piece)
            columns = [pa.array(column, type_) for column, type_ in zip(zip(*rows) if rows else [()] * 8, types)]
            if with_ids:
                columns.append(pa.array([p.astype(np.int32) for p in pieces], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names + ["ids"] * with_ids)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(cut, PIECES + (", ids array<int>" if with_ids else ""))


def _best_patterns(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable set of sizes that fits, by an unbounded knapsack over all capacities."""
    value, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        if fits:
            gains = value[room - sizes[:fits]] + prices[:fits]
            best = int(gains.argmax())
            value[room], chosen[room] = gains[best], best
        if value[room - 1] >= value[room]:
            value[room], chosen[room] = value[room - 1], -1
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= sizes[chosen[room]]
    return pattern


def solve_patterns(demand: dict[int, int], capacity: int, rounds: int = 5000) -> list[tuple[dict[int, int], int]]:
    """``(pattern, uses)`` that together hold ``demand`` (pieces per size) exactly.

    Revised simplex on the linear program that covers the demand with the fewest sequences; it stops
    when no pattern could improve the program, or after ``rounds`` pivots with the best one so far.
    """
    sizes = np.array(sorted(size for size, n in demand.items() if n), int)
    left = np.array([demand[size] for size in sizes], float)
    if not len(sizes):
        return []
    basis = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    uses = inverse @ left
    for _ in range(rounds):
        prices = inverse.sum(axis=0)
        column = _best_patterns(prices, sizes, capacity)
        if prices @ column <= 1 + 1e-6:
            break
        direction = inverse @ column
        ratios = np.where(direction > 1e-9, uses / np.where(direction > 1e-9, direction, 1), np.inf)
        leaves = int(ratios.argmin())
        step = ratios[leaves]
        pivot = inverse[leaves] / direction[leaves]
        inverse -= np.outer(direction, pivot)
        inverse[leaves] = pivot
        uses = np.maximum(uses - step * direction, 0)
        uses[leaves] = step
        basis[:, leaves] = column
    plan = []
    for n in np.argsort(-uses):
        pattern = basis[:, n].astype(int)
        whole = int(min(uses[n] + 1e-6, *(left[pattern > 0] // pattern[pattern > 0])))
        if whole > 0:
            left -= whole * pattern
            plan.append(({int(s): int(k) for s, k in zip(sizes, pattern) if k}, whole))
    while left.any():
        room, pattern = capacity, {}
        for n in reversed(range(len(sizes))):
            count = int(min(left[n], room // sizes[n]))
            if count:
                pattern[int(sizes[n])] = count
                room -= count * sizes[n]
        again = int(min(left[np.searchsorted(sizes, s)] // k for s, k in pattern.items()))
        for s, k in pattern.items():
            left[np.searchsorted(sizes, s)] -= again * k
        plan.append((pattern, again))
    return plan


def _ranges(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int]]:
    """``(size, first_rank, per_sequence, first_sequence, next_rank)`` of each size in each pattern."""
    rows, taken, sequence = [], Counter(), 0
    for pattern, uses in plan:
        for size, count in pattern.items():
            rows.append((size, taken[size], count, sequence, taken[size] + count * uses))
            taken[size] += count * uses
        sequence += uses
    return rows


def assign_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, grain: int = GRAIN) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the piece's first position in its sequence.

    ``pieces`` must be a stored table, because places are numbers within the tasks that wrote it.
    """
    by_task = pieces.groupBy("size", "task").agg(F.count(F.lit(1)).alias("n"))
    demand = {row["size"]: row["n"] for row in by_task.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    ranges = _ranges(solve_patterns(demand, capacity // grain))
    before = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("size", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    starts: dict[int, list[tuple[int, int, int]]] = {}
    for size, first, count, sequence, _ in ranges:
        starts.setdefault(size, []).append((first, count, sequence))
    shared = pieces.sparkSession.sparkContext.broadcast({s: np.array(r).T for s, r in starts.items()})

    @F.pandas_udf("long")
    def sequence_of(sizes, ranks):
        size, rank = sizes.to_numpy(), ranks.to_numpy()
        found = np.empty(len(rank), np.int64)
        for s in np.unique(size):
            first, count, sequence = shared.value[s]
            mine = rank[size == s]
            at = np.searchsorted(first, mine, "right") - 1
            found[size == s] = sequence[at] + (mine - first[at]) // count[at]
        return type(ranks)(found)

    ranked = pieces.join(firsts, ["size", "task"]).withColumn(
        "sequence_id", sequence_of("size", F.col("place") + F.col("earlier"))
    )
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "task", "place")
    offset = F.coalesce(F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return ranked.withColumn("offset", offset).drop("task", "size", "place", "earlier")


def pack_documents(docs: DataFrame, vocabulary_path: str, with_ids: bool = False) -> DataFrame:
    """One row per piece: document, position in it, length, checksum of its ids, sequence and offset.

    Every token of every row of ``docs(doc_id, text)`` lies in exactly one piece, and a sequence holds
    at most 1024 tokens without gaps. Repeated rows are packed as often as they occur. ``with_ids``
    adds the ids, ready to be gathered into sequences.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = file.read()
    pieces = Scratch(docs.sparkSession, "packing").keep(cut_documents(docs, vocabulary, with_ids=with_ids), "pieces")
    return assign_sequences(pieces)


def run_packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Placement of every document's tokens in training sequences."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_documents(documents, os.path.join(folder, "byte_bpe_50k.json"))
