"""Ranked lexical search with posting lists cut into blocks of similar documents.

Documents are searched in shards. Within a shard, the documents that hold a term (its posting
list) are grouped around some of their own, and each block keeps a summary: the largest impact that
any of its documents has for each term. A query cannot score a document above the bound that its
block's summary gives, so blocks whose bound is below the scores already found are skipped, and
nothing else is. Terms are taken from rare to common; a document first met at one term has none of
the rarer ones, which therefore count for nothing in the bound.

Scores are whole numbers, small enough for floating-point sums of them to be exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.llm.running import running_totals
from pulseframe.llm.storage import Scratch
from pulseframe.sources.tables import table_path

TOP = 50
#: ASCII letters in lower case, digits and all bytes beyond ASCII make up terms; the rest are blanks.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Queries are answered together while their texts before the last one have up to so many characters.
QUERY_CHARS = 1 << 17
#: Documents times terms in a shard, which is held as a full matrix.
SHARD_CELLS = 1 << 24
BLOCK_DOCUMENTS = 32
SIMILARITY_DIRECTIONS = 64

VECTOR_SCHEMA = "doc_id long, length long, terms array<int>, counts array<int>"


def term_vectors(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Length in terms, and how often each of ``terms`` occurs, for every row of ``docs(doc_id, text)`` that has any term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, lengths, starts, numbers, counts = [], [], [0], [], []
            for n, text in enumerate(batch.column("text").cast(pa.binary())):
                words = (text.as_py() or b"").translate(TERM_BYTES).split()
                if words:
                    found = Counter(words)
                    known = found.keys() & terms.keys()
                    kept.append(n)
                    lengths.append(len(words))
                    numbers += [terms[word] for word in known]
                    counts += [found[word] for word in known]
                    starts.append(len(numbers))
            offsets = pa.array(starts, pa.int32())
            columns = [batch.column("doc_id").take(pa.array(kept, pa.int64())), pa.array(lengths, pa.int64())]
            columns += [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (numbers, counts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, VECTOR_SCHEMA)


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What an occurrence count adds to a score per unit of the term's weight, given the document's length."""
    spread = 50 + 50 * lengths * documents // all_terms
    return 10**9 * counts // (1000 * counts + 20 * spread)


def term_weights(found_in: np.ndarray, documents: int) -> np.ndarray:
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * found_in + 1)))


class Shard:
    """Some documents as rows of a matrix of impacts, whose columns are terms from rare to common."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.largest = matrix.max(axis=0)
        terms, self.postings = np.nonzero(matrix.T)
        self.starts = np.searchsorted(terms, np.arange(matrix.shape[1] + 1))
        # Products of projections on random directions stand in for those of whole documents.
        onto = np.random.default_rng(0).choice(np.float32([-1, 1]), (matrix.shape[1], SIMILARITY_DIRECTIONS))
        views = matrix.astype(np.float32) @ onto
        self.views = views / np.maximum(np.linalg.norm(views, axis=1), 1)[:, None]

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """A term's documents, similar ones together, and where each block of them starts."""
        members = self.postings[self.starts[term] : self.starts[term + 1]]
        if len(members) <= BLOCK_DOCUMENTS:
            return members, np.zeros(1, np.int64)
        nearest = (self.views[members] @ self.views[members[::BLOCK_DOCUMENTS]].T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        return members[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))

    def search(self, weights: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Scores of documents (rows) for queries (rows of ``weights``), 0 where they cannot reach the best.

        ``best`` holds each query's highest scores so far, in any order, and is brought up to date.
        """
        scores = np.zeros((len(self.matrix), len(weights)))
        asks = weights > 0
        asked_by = np.ascontiguousarray(asks.T)
        # What a document without any rarer term can score at most, by term.
        ahead = np.cumsum((weights * self.largest).T[::-1], axis=0)[::-1]
        least = best.min(axis=0)
        for term in np.flatnonzero(self.largest):
            asking = np.flatnonzero(asked_by[term] & (ahead[term] >= least))
            if not len(asking):
                continue
            members, starts = self.blocks(term)
            columns = np.flatnonzero(asks[asking].any(axis=0))
            rows, wanted = self.matrix[np.ix_(members, columns)], weights[np.ix_(asking, columns)].T
            rest = np.searchsorted(columns, term)
            summaries = np.maximum.reduceat(rows[:, rest:], starts)
            possible = summaries @ wanted[rest:] >= least[asking]
            chosen, open_blocks = possible.any(axis=0), possible.any(axis=1)
            if not open_blocks.any():
                continue
            inside = np.repeat(open_blocks, np.diff(starts, append=len(members)))
            found, asking = rows[inside] @ wanted[:, chosen], asking[chosen]
            place = np.ix_(members[inside], asking)
            both = np.concatenate([best[:, asking], np.where(scores[place] > 0, 0, found)])
            scores[place] = found
            best[:, asking] = np.partition(both, len(both) - len(best), axis=0)[-len(best) :]
            least[asking] = best[:, asking].min(axis=0)
        return np.where(scores >= least, scores, 0)


def _highest(found: tuple[np.ndarray, ...], top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` rows per query of (query, document, score), equal scores by document."""
    order = np.lexsort((found[1], -found[2], found[0]))
    found = tuple(column[order] for column in found)
    return tuple(column[np.arange(len(order)) - np.searchsorted(found[0], found[0]) < top] for column in found)


def _answer(vectors: DataFrame, queries: list[Row], terms: dict[bytes, int], top: int) -> DataFrame:
    """``(query, doc_id, score)``: each task's highest documents for each of ``queries``, by their place in the list."""
    documents, all_terms = vectors.agg(F.count(F.lit(1)), F.sum("length")).first()
    found_in = np.zeros(len(terms), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        found_in[term] = count
    column = np.empty(len(terms), np.int64)
    column[np.argsort(found_in, kind="stable")] = np.arange(len(terms))
    weights = np.zeros((len(queries), len(terms)))
    for n, query in enumerate(queries):
        asked = [terms[word] for word in set(query["text"].encode().translate(TERM_BYTES).split())]
        weights[n, column[asked]] = term_weights(found_in[asked], documents)
    shard_rows = max(1, SHARD_CELLS // max(1, len(terms)))
    last = np.iinfo(np.int64).max

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.ones((top, len(queries)))
        kept = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        for batch in batches:
            for at in range(0, len(batch), shard_rows):
                part = batch.slice(at, shard_rows)
                sizes = part.column("terms").value_lengths().to_numpy(zero_copy_only=False)
                rows = np.repeat(np.arange(len(part)), sizes)
                counts = part.column("counts").flatten().to_numpy().astype(np.int64)
                lengths = part.column("length").to_numpy()[rows]
                matrix = np.zeros((len(part), len(terms)))
                matrix[rows, column[part.column("terms").flatten().to_numpy()]] = impacts(counts, lengths, documents, all_terms)
                scores = Shard(matrix).search(weights, best)
                row, query = np.nonzero(scores)
                ids = part.column("doc_id").fill_null(last).to_numpy()[row]
                kept = _highest(tuple(map(np.append, kept, (query, ids, scores[row, query]))), top)
        ids = pa.array(kept[1], mask=kept[1] == last)
        yield pa.RecordBatch.from_arrays([pa.array(kept[0]), ids, pa.array(kept[2].astype(np.int64))], ["query", "doc_id", "score"])

    return vectors.mapInArrow(search, "query long, doc_id long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents for each row of ``queries(item_id, text)``.

    Documents are rows of ``docs(doc_id, text)``; those that share an id are ranked one by one. Only
    scores above 0 count, and equal ones rank by id, null last. Null and blank texts, as documents or
    as queries, find nothing. Queries that share an item's id are answered one by one. Other columns
    are ignored.
    """
    scratch = Scratch(docs.sparkSession, "search")
    asked = queries.filter("text IS NOT NULL").select("item_id", "text")
    asked = running_totals(asked, ["item_id", "text"], {"chars": F.length("text")}, scratch)
    asked = scratch.keep(asked.select("item_id", "text", F.floor(F.col("chars") / QUERY_CHARS).alias("part")), "queries")
    answers = asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    for (part,) in asked.select("part").distinct().orderBy("part").collect():
        together = asked.filter(F.col("part") == part).orderBy("item_id", "text").collect()
        words = {word for query in together for word in query["text"].encode().translate(TERM_BYTES).split()}
        terms = {word: n for n, word in enumerate(sorted(words))}
        if not terms:
            continue
        vectors = scratch.keep(term_vectors(docs, terms), "vectors")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = _answer(vectors, together, terms, top).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        items = F.array(*[F.lit(query["item_id"]) for query in together])
        answers = answers.unionByName(
            ranked.select(F.get(items, F.col("query").cast("int")).alias("item_id"), "rank", "doc_id", "score")
        )
    return answers


def run_ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return ranked_documents(docs, items)
