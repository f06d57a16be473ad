"""Near-duplicate embeddings through navigable small-world graphs, one per shard.

Each shard of vectors gets a hierarchical graph: sparse upper layers lead a search close to
its target, the lowest holds all vectors. Blocks of vectors then search every shard with a
beam. Each search is audited with some of the block's vectors and with probes, made to lie just
within reach of known nodes: the beam widens until enough of their links are found. Where even
the widest fails, the block is compared with the whole shard; so is a vector whose beam holds
nothing but links.
Links are checked in double precision. A pair of shards gives how many links each vector has and
a forest that joins what the links join, so a dense group costs no row per link.
"""

from __future__ import annotations

from collections.abc import Iterator
from io import BytesIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.components import connected_components
from pulseframe.llm.storage import Scratch, read_file, write_file
from pulseframe.sources.tables import table_path

MIN_COSINE = 0.95
SHARD_ROWS = 16_384
NEIGHBOURS = 16
BUILD_BEAM = 32
SEARCH_BEAMS = (16, 48, 144)
#: Vectors of each block, and as many probes, by which its search is audited.
AUDITED = 64
MIN_RECALL = 0.98
BLOCK = 512
#: Cosines this far below the threshold in single precision are checked again in double.
SLACK = 1e-4
#: Links that are checked in double precision, or joined, at a time.
LINKS_AT_ONCE = 1 << 16


def _top(similar: np.ndarray, n: int) -> np.ndarray:
    """Columns of the ``n`` largest values per row, largest first."""
    if similar.shape[1] > n:
        part = np.argpartition(-similar, n - 1, axis=1)[:, :n]
    else:
        part = np.tile(np.arange(similar.shape[1]), (len(similar), 1))
    return np.take_along_axis(part, np.argsort(-np.take_along_axis(similar, part, 1), axis=1, kind="stable"), 1)


class Layer:
    """Graph over the first ``size`` of a shard's vectors, which are of length one."""

    def __init__(self, vectors: np.ndarray, size: int, width: int = NEIGHBOURS):
        self.vectors, self.size = vectors, size
        self.links = np.full((size, 2 * width), -1, np.int32)

    def search(self, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Nearest found nodes of each query and their cosines, best first; -1 where there are fewer."""
        count = len(queries)
        rows = np.arange(count)
        ids = np.full((count, beam), -1, np.int64)
        near = np.full((count, beam), -np.inf, np.float32)
        done = np.ones((count, beam), bool)
        seen = np.zeros((count, self.size + 1), bool)
        starts = min(beam, entry.shape[1])
        ids[:, :starts] = entry[:, :starts]
        near[:, :starts] = np.where(
            ids[:, :starts] >= 0, np.einsum("qnd,qd->qn", self.vectors[ids[:, :starts]], queries), -np.inf
        )
        done[:, :starts] = ids[:, :starts] < 0
        seen[rows[:, None], ids[:, :starts]] = True
        active = rows
        while len(active):
            waiting = np.where(done[active], -np.inf, near[active])
            best = waiting.argmax(axis=1)
            going = np.isfinite(waiting[np.arange(len(active)), best])
            active, best = active[going], best[going]
            if not len(active):
                break
            done[active, best] = True
            found = self.links[ids[active, best]].astype(np.int64)
            fresh = (found >= 0) & ~seen[active[:, None], found]
            seen[active[:, None], found] = True
            cosines = np.einsum("qnd,qd->qn", self.vectors[found], queries[active])
            all_near = np.concatenate([near[active], np.where(fresh, cosines, -np.inf)], axis=1)
            all_ids = np.concatenate([ids[active], np.where(fresh, found, -1)], axis=1)
            all_done = np.concatenate([done[active], ~fresh], axis=1)
            keep = _top(all_near, beam)
            near[active] = np.take_along_axis(all_near, keep, 1)
            ids[active] = np.take_along_axis(all_ids, keep, 1)
            done[active] = np.take_along_axis(all_done, keep, 1)
        return ids, near

    def _spread_out(self, of: np.ndarray, options: np.ndarray) -> np.ndarray:
        """Choose links for nodes ``of``: near ones first, but none closer to a chosen link than to the node."""
        width = self.links.shape[1]
        known = options >= 0
        near = np.where(known, np.einsum("qnd,qd->qn", self.vectors[options], self.vectors[of]), -np.inf)
        order = _top(near, min(options.shape[1], 3 * width))
        options, near = np.take_along_axis(options, order, 1), np.take_along_axis(near, order, 1)
        between = np.einsum("qnd,qmd->qnm", self.vectors[options], self.vectors[options])
        chosen = np.zeros(options.shape, bool)
        for n in range(options.shape[1]):
            closest = np.where(chosen, between[:, n], -np.inf).max(axis=1)
            chosen[:, n] = np.isfinite(near[:, n]) & (closest < near[:, n]) & (chosen.sum(axis=1) < width)
        # Free places go to the nearest of the others.
        rank = np.where(chosen, 2.0, 0.0) + np.where(np.isfinite(near), near, -9)
        picked = _top(rank, width)
        result = np.where(np.isfinite(np.take_along_axis(near, picked, 1)), np.take_along_axis(options, picked, 1), -1)
        return np.pad(result, ((0, 0), (0, width - result.shape[1])), constant_values=-1)

    def insert(self, new: np.ndarray, found: np.ndarray) -> None:
        """Link nodes ``new`` with what a search found for them, with each other, and back."""
        mutual = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(mutual, -np.inf)
        peers = new[_top(mutual, min(len(new), self.links.shape[1]))]
        peers = np.where(peers == new[:, None], -1, peers)
        self.links[new] = self._spread_out(new, np.concatenate([found, peers], axis=1))
        to = self.links[new].ravel()
        source = np.repeat(new, self.links.shape[1])[to >= 0]
        to = to[to >= 0]
        order = np.argsort(to, kind="stable")
        to, source = to[order], source[order]
        nodes, first, counts = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, counts)
        back = np.full((len(nodes), counts.max(initial=1)), -1, np.int64)
        back[np.repeat(np.arange(len(nodes)), counts), place] = source
        for at in range(0, len(nodes), BLOCK):
            part = nodes[at : at + BLOCK]
            old = self.links[part].astype(np.int64)
            added = back[at : at + BLOCK]
            added = np.where((added[:, :, None] == old[:, None, :]).any(axis=2), -1, added)
            self.links[part] = self._spread_out(part, np.concatenate([old, added], axis=1))


class SmallWorld:
    """Hierarchical graph over ``vectors``; each layer holds the first part of the one below."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        sizes = [len(vectors)]
        while sizes[-1] > 2 * BLOCK:
            sizes.append(sizes[-1] // 16)
        self.layers: list[Layer] = []
        for size in reversed(sizes):
            layer = Layer(vectors, size)
            first = np.arange(min(size, BLOCK))
            layer.insert(first, np.full((len(first), 1), -1))
            for at in range(BLOCK, size, BLOCK):
                new = np.arange(at, min(at + BLOCK, size))
                entry = self._entry(vectors[new], self.layers)
                # Nodes of the layers above may still be missing from this one.
                layer.insert(new, layer.search(vectors[new], np.where(entry < at, entry, 0), BUILD_BEAM)[0])
            self.layers.append(layer)

    @staticmethod
    def _entry(queries: np.ndarray, layers: list[Layer]) -> np.ndarray:
        entry = np.zeros((len(queries), 1), np.int64)
        for layer in layers:
            entry = layer.search(queries, entry, 4)[0][:, :1]
        return entry

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        return self.layers[-1].search(queries, self._entry(queries, self.layers[:-1]), min(beam, len(self.vectors)))

    def probes(self, least: float) -> np.ndarray:
        """Made-up vectors that each have one node of the shard at a cosine just above ``least``."""
        rng = np.random.default_rng(len(self.vectors))
        nodes = self.vectors[rng.integers(len(self.vectors), size=AUDITED)]
        aside = rng.standard_normal(nodes.shape).astype(np.float32)
        aside -= np.einsum("nd,nd->n", aside, nodes)[:, None] * nodes
        aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-6)[:, None]
        cosine = np.float32(min(least + SLACK, 1.0))
        return cosine * nodes + np.sqrt(1 - cosine**2) * aside

    def found_share(self, queries: np.ndarray, linked: np.ndarray, least: float, beam: int) -> float:
        """Mean share of their links that a search finds, over the ``queries`` that have some in ``linked``."""
        ids, near = self.search(queries, beam)
        found = np.zeros((len(queries), len(self.vectors) + 1), bool)
        found[np.arange(len(queries))[:, None], ids] = True
        links = linked.sum(axis=1)
        shares = (found[:, :-1] & linked).sum(axis=1) / np.maximum(links, 1)
        # A beam full of links is not relied on, so it need not hold them all.
        shares[near[:, -1] >= least] = 1
        return float(shares[links > 0].mean()) if links.any() else 1.0

    def beam_for(self, queries: np.ndarray, least: float) -> int | None:
        """The narrowest beam that passes the audit for a block of vectors, if any does."""
        some = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
        audited = np.concatenate([queries[some], self.probes(least)])
        linked = audited @ self.vectors.T >= least
        return next((b for b in SEARCH_BEAMS if self.found_share(audited, linked, least, b) >= MIN_RECALL), None)

    def within(self, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a node whose cosine is at least ``least``, as two arrays of their places."""
        row = to = np.empty(0, np.int64)
        unsure = np.arange(len(queries))
        beam = self.beam_for(queries, least)
        if beam:
            ids, near = self.search(queries, beam)
            # Everything in the beam is a link, so there may be more behind it.
            full = near[:, -1] >= least
            unsure = np.flatnonzero(full)
            row, place = np.nonzero((near >= least) & ~full[:, None])
            to = ids[row, place]
        more, nodes = np.nonzero(queries[unsure] @ self.vectors.T >= least)
        return np.concatenate([row, unsure[more]]), np.concatenate([to, nodes])


class Forest:
    """Sets of nodes, numbered from 0, that links have joined so far."""

    def __init__(self, nodes: int):
        self.root = np.arange(nodes)

    def join(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join the sets of each pair; returns pairs of nodes that suffice to join the same sets."""
        joined = [(a[:0], b[:0])]
        while len(a):
            ends = np.sort(np.stack([self.root[a], self.root[b]]), axis=0)
            apart = ends[0] != ends[1]
            a, b, (low, high) = a[apart], b[apart], ends[:, apart]
            to = np.arange(len(self.root))
            np.minimum.at(to, high, low)
            moved = np.unique(high)
            joined.append((moved, to[moved]))
            while (to[to] != to).any():
                to = to[to]
            self.root = to[self.root]
        return np.concatenate([j[0] for j in joined]), np.concatenate([j[1] for j in joined])


def write_graphs(vectors: DataFrame, shards: int, folder: str) -> DataFrame:
    """``(shard, path)`` of stored graphs over the unit vectors of ``vectors(node, copies, unit)``."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        units = np.stack(rows["unit"]).astype(np.float64)
        graph = SmallWorld(units.astype(np.float32))
        sink = BytesIO()
        links = {f"links{n}": layer.links for n, layer in enumerate(graph.layers)}
        np.savez(sink, ids=rows["node"].to_numpy(), copies=rows["copies"].to_numpy(), units=units, **links)
        shard = int(rows["shard"].iloc[0])
        path = f"{folder}/{shard}-{np.random.default_rng().integers(1 << 62):x}.npz"
        write_file(path, sink.getvalue())
        return pd.DataFrame({"shard": [shard], "path": [path]})

    placed = vectors.withColumn("place", F.xxhash64("node")).withColumn("shard", F.pmod("place", F.lit(shards)))
    return placed.groupBy("shard").applyInPandas(build, "shard long, path string")


class Shard:
    """A stored graph with the ids, copies and exact vectors of its nodes."""

    def __init__(self, path: str):
        stored = np.load(BytesIO(read_file(path)))
        self.ids, self.copies, self.units = stored["ids"], stored["copies"], stored["units"]
        self.graph = SmallWorld.__new__(SmallWorld)
        self.graph.vectors, self.graph.layers = self.units.astype(np.float32), []
        for n in range(sum(name.startswith("links") for name in stored.files)):
            layer = Layer.__new__(Layer)
            layer.links = stored[f"links{n}"]
            layer.vectors, layer.size = self.graph.vectors, len(layer.links)
            self.graph.layers.append(layer)

    def links_from(self, other: Shard, least: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per block of ``other``, where it starts and its links: places in the block and in this shard."""
        for at in range(0, len(other.ids), BLOCK):
            units = other.units[at : at + BLOCK]
            row, to = self.graph.within(units.astype(np.float32), least - SLACK)
            exact = np.empty(len(row), bool)
            for n in range(0, len(row), LINKS_AT_ONCE):
                part = slice(n, n + LINKS_AT_ONCE)
                exact[part] = np.einsum("nd,nd->n", units[row[part]], self.units[to[part]]) >= least
            yield at, row[exact], to[exact]

    def own_links(self, least: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Links within the shard, each from both of its ends, whichever search found it."""
        size = len(self.ids)
        found = np.zeros((size, -(-size // 8)), np.uint8)
        for at, row, to in self.links_from(self, least):
            block = np.zeros((min(BLOCK, size - at), size), bool)
            block[row, to] = True
            found[at : at + BLOCK] = np.packbits(block, axis=1)
        for at in range(0, size, BLOCK):
            block = np.unpackbits(found[at : at + BLOCK], axis=1, count=size)
            block |= np.unpackbits(found[:, at // 8 : (at + BLOCK) // 8], axis=1)[:, : len(block)].T
            np.fill_diagonal(block[:, at:], 0)
            yield at, *np.nonzero(block)


def links_between(own: Shard, other: Shard | None, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids ``a`` and ``b`` and numbers ``others``, as ``vector_links`` returns them, for two shards or within one."""
    size = len(own.ids)
    ids = np.concatenate([own.ids, other.ids]) if other else own.ids
    copies = np.concatenate([own.copies, other.copies]) if other else own.copies
    others, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
    for at, row, to in other.links_from(own, least) if other else own.own_links(least):
        for n in range(0, len(row), LINKS_AT_ONCE):
            a, b = row[n : n + LINKS_AT_ONCE] + at, to[n : n + LINKS_AT_ONCE] + (size if other else 0)
            np.add.at(others, a, copies[b])
            if other:
                np.add.at(others, b, copies[a])
            high, low = forest.join(a, b)
            yield ids[high], ids[low], np.zeros(len(high), np.int64)
    linked = np.flatnonzero(others)
    yield ids[linked], ids[linked], others[linked]


def vector_links(graphs: DataFrame, least: float) -> DataFrame:
    """What the links of cosine ``least`` or more between vectors of all shards come to: ``(a, b, others)``.

    Rows with ``a = b`` add up to the number of rows that vector ``a`` links with, copies of itself left
    out. The other rows, with 0 ``others``, join exactly the vectors that links join, directly or not.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, other in zip(batch.column("path").to_pylist(), batch.column("other").to_pylist()):
                for columns in links_between(Shard(own), Shard(other) if other != own else None, least):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "others"])

    count = graphs.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0] + 1
    later = F.explode(F.sequence(F.col("shard"), F.lit(count - 1))).alias("other_shard")
    others = graphs.select(F.col("shard").alias("other_shard"), F.col("path").alias("other"))
    pairs = graphs.select("path", later).join(others, "other_shard").select("path", "other")
    return pairs.repartition(count * (count + 1) // 2).mapInArrow(search, "a long, b long, others long")


def vector_groups(vectors: DataFrame, least: float = MIN_COSINE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other rows whose cosine is at least ``least``; ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the row that has it. Vectors that are null or
    zero, or hold a null or non-finite component, link with nothing. So do rows with a null id. Equal
    vectors are searched once and counted each. All vectors must have one length.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    usable = F.col("vec_id").isNotNull() & (squares > 0) & (squares < float("inf")) & ~F.isnan(squares)
    unit = F.transform("embedding", lambda x: x / F.sqrt(squares))
    rows = rows.withColumn("embedding", F.when(usable, F.transform("embedding", lambda x: x + F.lit(0.0))))
    classes = scratch.keep(
        rows.filter("embedding IS NOT NULL")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
        .select("node", "copies", "embedding", unit.alias("unit")),
        "classes",
    )
    shards = 1 + classes.count() // shard_rows
    graphs = scratch.keep(write_graphs(classes.select("node", "copies", "unit"), shards, scratch.folder("graphs")), "graph-list")
    links = scratch.keep(vector_links(graphs, least), "links")
    linked = links.filter("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("others").alias("others"))
    groups = (
        classes.select("node", "copies", "embedding")
        .join(linked, "node", "left")
        .join(connected_components(links, scratch), "node", "left")
        .select(
            "embedding",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return (
        rows.join(groups, "embedding", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def run_embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link count and near-duplicate group of every embedding."""
    return vector_groups(spark.read.parquet(table_path(tables_dir, "embeddings")))
