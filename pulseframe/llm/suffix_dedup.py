"""Removal of passages that already occur in an earlier document, by suffix arrays.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a document with a
smaller id. The corpus is first written as shards of bounded size. In each shard every window
of ``LENGTH`` bytes is marked with the smallest hash of the short strings inside it, so equal
windows have equal marks, and neighbouring windows mostly share one. A short string that is
frequent in different surroundings would bring them all together, so windows with such a
crowded mark are marked with the hash of all their bytes instead. A bit map of marks that
occur in at least two documents leaves out unique text. The remaining stretches are merged
across shards by their mark: each merge part builds a suffix array of its distinct stretches by
Larsson-Sadakane refinement, takes common prefixes as Kasai does, and so finds the first
document of every window. Each shard looks its stretches up in the sorted answers by binary
search and drops the covered bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from io import BytesIO
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.storage import Scratch, read_file, write_file
from pulseframe.sources.tables import table_path

LENGTH = 50
#: Length of the short strings whose smallest hash marks a window.
MARK = 16
SHARD_BYTES = 8 << 20
PART_BYTES = 4 << 20
BLOCK = 1 << 20
#: Text that one suffix array of a merge part covers, unless a single mark has more.
ARRAY_BYTES = 1 << 20
#: Log2 of the largest bit map of repeated marks: 2 ** 31 bits are 256 MB.
MAX_MAP = 31
_MIX = np.uint64(0x9E3779B97F4A7C15)
NO_MARKS = np.empty(0, np.uint64)


def window_marks(data: np.ndarray) -> np.ndarray:
    """Mark of the window that starts at each byte, for all windows inside ``data``."""
    if len(data) < LENGTH:
        return np.empty(0, np.uint64)
    hashes, width = (data.astype(np.uint64) + np.uint64(1)) * _MIX, 1
    while width < MARK:
        mixed = hashes ^ (hashes >> np.uint64(29))
        hashes = mixed[:-width] * _MIX + hashes[width:]
        width *= 2
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    inside, reach = LENGTH - MARK + 1, 1
    while reach * 2 <= inside:
        hashes = np.minimum(hashes[:-reach], hashes[reach:])
        reach *= 2
    rest = inside - reach
    smallest = np.minimum(hashes[:-rest], hashes[rest:]) if rest else hashes
    # The smallest of many hashes is small; mixing again spreads marks over the whole range.
    return (smallest ^ (smallest >> np.uint64(31))) * _MIX


def window_keys(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of all bytes of the windows at ``starts``."""
    keys = np.zeros(len(starts), np.uint64)
    for n in range(LENGTH):
        keys = (keys ^ data[starts + n]) * _MIX
        keys ^= keys >> np.uint64(29)
    return keys


def _positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every position of runs with these starts and lengths, one run after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class Shard:
    """Documents of one shard file in the order of their ids, and the marked stretches of their text.

    Each window with one of the sorted marks ``crowded`` is a stretch of its own, marked with its key.
    """

    def __init__(self, path: str, crowded: np.ndarray = NO_MARKS):
        self.crowded = crowded
        table = pa.ipc.open_file(BytesIO(read_file(path))).read_all()
        self.ids = table["doc_id"].to_numpy()
        self.known = table["known"].to_numpy(zero_copy_only=False)
        self.texts = table["text"].to_pylist()
        self.buffer = b"".join(self.texts)
        self.ends = np.cumsum([len(text) for text in self.texts], dtype=np.int64)
        starts, marks = self._stretches()
        doc = np.searchsorted(self.ends, starts, "right")
        stops = np.append(starts[1:], max(len(self.buffer) - LENGTH + 1, 0))
        inside = np.zeros(len(starts), bool)
        if len(starts):
            inside = (starts + LENGTH <= self.ends[doc]) & self.known[doc]
        self.starts, self.windows = starts[inside], (stops - starts)[inside]
        self.doc, self.marks = doc[inside], marks[inside]

    def _stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and mark of each run of windows with one mark, a block of text at a time.

        Runs also end where a document has its last window, so that the windows across two
        documents are runs of their own.
        """
        data = np.frombuffer(self.buffer, np.uint8)
        borders = np.unique(np.concatenate([self.ends, np.maximum(self.ends - LENGTH + 1, 0)]))
        starts, marks = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for at in range(0, len(data) - LENGTH + 1, BLOCK):
            block = window_marks(data[at : at + BLOCK + LENGTH - 1])
            within = borders[np.searchsorted(borders, at) : np.searchsorted(borders, at + len(block))] - at
            fresh = np.unique(np.concatenate([[0], np.flatnonzero(block[1:] != block[:-1]) + 1, within]))
            if len(self.crowded):
                place = np.searchsorted(self.crowded, block[fresh])
                hit = self.crowded[np.minimum(place, len(self.crowded) - 1)] == block[fresh]
                alone = _positions(fresh[hit], np.diff(np.append(fresh, len(block)))[hit])
                block[alone] = window_keys(data, alone + at)
                fresh = np.union1d(fresh, alone)
            starts.append(fresh + at)
            marks.append(block[fresh])
        return np.concatenate(starts), np.concatenate(marks)

    def candidates(self, repeated: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Stretches whose mark is in the bit map, ordered by merge part, and their parts."""
        bit = self.marks >> np.uint64(64 - int(np.log2(len(repeated) * 8)))
        found = np.flatnonzero(repeated[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
        part = (self.marks[found] % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        return found[order], part[order]

    def stretches(self, chosen: np.ndarray) -> Iterator[bytes]:
        for at in range(0, len(chosen), BLOCK):
            first = self.starts[chosen[at : at + BLOCK]]
            stop = first + self.windows[chosen[at : at + BLOCK]] + LENGTH - 1
            yield from (self.buffer[a:b] for a, b in zip(first.tolist(), stop.tolist()))

    def large_marks(self, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Marks whose distinct stretches have more than ``least`` bytes together, and those bytes."""
        order = np.argsort(self.marks, kind="stable")
        mark, sizes = self.marks[order], self.windows + LENGTH - 1
        cuts = np.flatnonzero(np.append(True, mark[1:] != mark[:-1])[: len(mark)])
        if not len(cuts):
            return NO_MARKS, np.empty(0, np.int64)
        large = np.add.reduceat(sizes[order], cuts) > least
        chosen = order[np.repeat(large, np.diff(np.append(cuts, len(order))))]
        data = np.frombuffer(self.buffer, np.uint8)
        first = window_keys(data, self.starts[chosen]) ^ self.windows[chosen].astype(np.uint64)
        last = window_keys(data, self.starts[chosen] + self.windows[chosen] - 1)
        chosen = chosen[np.unique(first * _MIX ^ last, return_index=True)[1]]
        marks, number = np.unique(self.marks[chosen], return_inverse=True)
        n_bytes = np.bincount(number, sizes[chosen], len(marks)).astype(np.int64)
        return marks[n_bytes > least], n_bytes[n_bytes > least]


def write_shards(docs: DataFrame, folder: str, limit: int = SHARD_BYTES) -> DataFrame:
    """``(path, n_bytes)`` of files that hold all rows of ``docs(doc_id, text)``, about ``limit`` bytes each."""

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda row: (row[0] is None, row[0] or 0))
        columns = [
            pa.array([row[0] or 0 for row in rows], pa.int64()),
            pa.array([row[0] is not None for row in rows]),
            pa.array([row[1] for row in rows], pa.large_binary()),
        ]
        sink = BytesIO()
        table = pa.Table.from_arrays(columns, ["doc_id", "known", "text"])
        with pa.ipc.new_file(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table)
        path = f"{folder}/{uuid4().hex}.arrow"
        write_file(path, sink.getvalue())
        size = sum(len(row[1]) for row in rows)
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size])], ["path", "n_bytes"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                rows.append((doc_id, data))
                size += len(data)
                if size >= limit:
                    yield pack(rows)
                    size = 0
        if rows:
            yield pack(rows)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(write, "path string, n_bytes long")


def repeated_marks(
    shards: DataFrame, log_bits: int, count: int, limit: int, crowded: np.ndarray = NO_MARKS
) -> tuple[np.ndarray, np.ndarray]:
    """Bit map, by leading bits, of the marks that occur in at least two documents, and crowded marks.

    Crowded are marks whose stretches in all ``count`` shards have more than ``limit`` bytes. Shards
    where a mark has less than an even share of that do not count, so no other mark has over twice the limit.
    """
    log_groups = max(4, log_bits - 20)

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                shard = Shard(path, crowded)
                order = np.lexsort([shard.doc, shard.marks])
                mark, doc = shard.marks[order], shard.doc[order]
                if not len(mark):
                    continue
                new = np.append(True, (mark[1:] != mark[:-1]) | (doc[1:] != doc[:-1]))
                mark = mark[new]
                # Two mentions are as good as many.
                mark = mark[np.append([True, True], mark[2:] != mark[:-2])[: len(mark)]]
                group = (mark >> np.uint64(64 - log_groups)).astype(np.int64)
                low = (mark >> np.uint64(32 - log_groups)).astype(np.uint32)
                cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
                blobs = [low[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(low)))]
                large, sizes = shard.large_marks(limit // max(1, count))
                at = np.searchsorted(large >> np.uint64(64 - log_groups), np.append(group[cuts], 1 << log_groups).astype(np.uint64))
                per_group = [[values[a:b].tobytes() for a, b in zip(at, at[1:])] for values in (large, sizes)]
                columns = [pa.array(group[cuts]), *[pa.array(c, pa.binary()) for c in (blobs, *per_group)]]
                yield pa.RecordBatch.from_arrays(columns, ["part", "marks", "large", "sizes"])

    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        low = np.sort(np.concatenate([np.frombuffer(blob, np.uint32) for blob in rows["marks"]]))
        again = low[1:][low[1:] == low[:-1]]
        bits = np.zeros(1 << (log_bits - log_groups), np.uint8)
        bits[again >> np.uint32(32 - (log_bits - log_groups))] = 1
        large, number = np.unique(np.frombuffer(b"".join(rows["large"]), np.uint64), return_inverse=True)
        sizes = np.bincount(number, np.frombuffer(b"".join(rows["sizes"]), np.int64), len(large))
        packed = np.packbits(bits, bitorder="little").tobytes()
        return pd.DataFrame({"part": [rows["part"].iloc[0]], "bits": [packed], "crowded": [large[sizes > limit].tobytes()]})

    spread = shards.mapInArrow(marks, "part long, marks binary, large binary, sizes binary")
    found = spread.groupBy("part").applyInPandas(repeats, "part long, bits binary, crowded binary").toPandas()
    size = 1 << (log_bits - log_groups - 3)
    bit_map = np.zeros(1 << (log_bits - 3), np.uint8)
    for part, bits in zip(found["part"], found["bits"]):
        bit_map[part * size : (part + 1) * size] = np.frombuffer(bits, np.uint8)
    return bit_map, np.sort(np.frombuffer(b"".join(found["crowded"]), np.uint64))


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Positions of ``data`` in the order of their suffixes.

    Larsson-Sadakane refinement: groups of equal prefixes are split by the group that starts where
    the prefix ends, which doubles its length; finished groups are not touched again.
    """
    # Seven bytes, each plus one, so that a suffix that ends sorts before one that goes on.
    length = 7
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(length, np.uint64)])
    keys = np.zeros(len(data), np.uint64)
    for n in range(length):
        keys = keys << np.uint64(9) | padded[n : n + len(data)]
    order = np.argsort(keys)
    ranked = keys[order]
    group = np.empty(len(data) + 1, np.int64)
    firsts = np.append(True, ranked[1:] != ranked[:-1])[: len(data)]
    group[order] = np.maximum.accumulate(np.where(firsts, np.arange(len(data)), 0)) + 1
    group[-1] = 0
    while True:
        alone = firsts & np.append(firsts[1:], True)[: len(data)]
        open_slots = np.flatnonzero(~alone)
        if not len(open_slots):
            return order
        members = order[open_slots]
        head = group[members]
        keys = head << 32 | group[np.minimum(members + length, len(data))]
        inner = np.argsort(keys)
        order[open_slots], keys = members[inner], keys[inner]
        firsts[open_slots] = np.append(True, keys[1:] != keys[:-1])
        starts = np.maximum.accumulate(np.where(firsts, np.arange(len(data)), 0)) + 1
        group[order[open_slots]] = starts[open_slots]
        length *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int, lanes: int = 4096) -> np.ndarray:
    """Length, up to ``limit``, of the prefix that each suffix in ``order`` shares with the one before it.

    Kasai's walk in text order, where each step may lose at most one byte of the last common prefix,
    done in many stretches of the text at a time.
    """
    size = len(data)
    before = np.full(size, size)
    before[order[1:]] = order[:-1]
    # Two different values past the end keep a match from running out of the text.
    left = np.append(data, np.zeros(limit, np.uint8)).astype(np.int16)
    right = left.copy()
    left[size:], right[size:] = -1, -2
    shared = np.zeros(size, np.int64)
    step = -(-size // lanes)
    at = np.arange(0, size, step)
    length = np.zeros(len(at), np.int64)
    for _ in range(step):
        at, length = at[at < size], length[at < size]
        other = before[at]
        length = np.where(other < size, np.maximum(length - 1, 0), 0)
        growing = np.flatnonzero((other < size) & (length < limit))
        while len(growing):
            a, b, n = at[growing], other[growing], length[growing]
            growing = growing[left[np.minimum(a + n, size + limit - 1)] == right[np.minimum(b + n, size + limit - 1)]]
            length[growing] += 1
            growing = growing[length[growing] < limit]
        shared[at] = length
        at = at + 1
    return shared[order]


def first_documents(stretches: list[bytes], docs: np.ndarray) -> np.ndarray:
    """First document of each window of each stretch, one stretch after the other."""
    data = np.frombuffer(b"".join(stretches), np.uint8)
    sizes = np.array([len(s) for s in stretches])
    begins = np.cumsum(sizes) - sizes
    order = suffix_array(data)
    fresh = common_prefixes(data, order, LENGTH) < LENGTH
    fresh[:1] = True
    place = np.arange(len(data)) - np.repeat(begins, sizes)
    valid = place <= np.repeat(sizes, sizes) - LENGTH
    doc = np.where(valid, np.repeat(docs, sizes), np.iinfo(np.int64).max)
    cuts = np.flatnonzero(fresh)
    first = np.repeat(np.minimum.reduceat(doc[order], cuts), np.diff(np.append(cuts, len(order))))
    by_place = np.empty(len(data), np.int64)
    by_place[order] = first
    return by_place[valid]


def _by_mark(mixed: np.ndarray, mark: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """``mixed`` in groups of about ``ARRAY_BYTES``, all stretches of a mark in one group."""
    mixed = mixed[np.argsort(mark[mixed], kind="stable")]
    _, first, number = np.unique(mark[mixed], return_index=True, return_inverse=True)
    group = (np.cumsum(sizes[mixed]) // ARRAY_BYTES)[first][number]
    return np.split(mixed, np.flatnonzero(np.diff(group)) + 1)


def _merge_part(rows: pd.DataFrame) -> pd.DataFrame:
    """Answer every shard's stretches of one merge part with the first document of their windows."""
    sent, known, mark_of = [], {}, {}
    for text, sizes, docs, marks in zip(rows["text"], rows["sizes"], rows["docs"], rows["marks"]):
        stops = np.cumsum(np.frombuffer(sizes, np.uint32), dtype=np.int64).tolist()
        stretches = [text[a:b] for a, b in zip([0, *stops], stops)]
        for stretch, doc in zip(stretches, np.frombuffer(docs, np.int64).tolist()):
            if known.get(stretch, doc) >= doc:
                known[stretch] = doc
        mark_of.update(zip(stretches, np.frombuffer(marks, np.uint64).tolist()))
        sent.append(stretches)
    number = {stretch: n for n, stretch in enumerate(known)}
    distinct, docs = list(known), np.fromiter(known.values(), np.int64, len(known))
    counts = np.array([len(stretch) - LENGTH + 1 for stretch in distinct])
    begins = np.cumsum(counts) - counts
    first = np.repeat(docs, counts)
    # Equal windows have equal marks, so a stretch whose mark no other has shares no window.
    _, same, times = np.unique([mark_of[s] for s in distinct], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(times[same] > 1)
    for group in _by_mark(mixed, same, counts + LENGTH - 1) if len(mixed) else []:
        first[_positions(begins[group], counts[group])] = first_documents([distinct[n] for n in group], docs[group])
    answers = []
    for stretches in sent:
        mine = np.array([number[s] for s in stretches])
        values = first[_positions(begins[mine], counts[mine])]
        # Runs of windows with the same first document are one entry.
        starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        answers.append((starts.astype(np.uint32).tobytes(), values[starts].tobytes()))
    return pd.DataFrame(
        {"path": rows["path"], "part": rows["part"], "starts": [a for a, _ in answers], "first": [b for _, b in answers]}
    )


def _sent(shard: Shard, repeated: np.ndarray, parts: int) -> Iterator[tuple]:
    """Per merge part: distinct stretches, their first documents, and each occurrence's stretch."""
    chosen, part = shard.candidates(repeated, parts)
    cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else []
    for a, b in zip(cuts, np.append(cuts[1:], len(part)) if len(part) else []):
        number: dict[bytes, int] = {}
        which = np.fromiter((number.setdefault(s, len(number)) for s in shard.stretches(chosen[a:b])), np.int64, b - a)
        yield int(part[a]), number, chosen[a:b], which


def _removed(shard: Shard, repeated: np.ndarray, parts: int, answers: dict[int, tuple[bytes, bytes]]) -> np.ndarray:
    """Whether each byte of the shard is covered by a window seen in an earlier document."""
    seen = np.zeros(len(shard.buffer), bool)
    for part, number, chosen, which in _sent(shard, repeated, parts):
        starts, first = (np.frombuffer(blob, kind) for blob, kind in zip(answers[part], (np.uint32, np.int64)))
        windows = np.array([len(s) - LENGTH + 1 for s in number])
        begins = np.cumsum(windows) - windows
        n = shard.windows[chosen]
        asked = _positions(begins[which], n)
        earlier = first[np.searchsorted(starts, asked, "right") - 1] < np.repeat(shard.ids[shard.doc[chosen]], n)
        seen[_positions(shard.starts[chosen], n)[earlier]] = True
    at = np.flatnonzero(seen)
    # Windows closer than their length cover one run of bytes.
    cuts = np.flatnonzero(np.diff(at, prepend=-LENGTH - 1) > LENGTH)
    gone = np.zeros(len(shard.buffer), bool)
    for start, stop in zip(at[cuts].tolist(), (at[np.append(cuts[1:], len(at)) - 1] + LENGTH).tolist() if len(at) else []):
        gone[start:stop] = True
    return gone


def remove_repeats(docs: DataFrame, shard_bytes: int = SHARD_BYTES, part_bytes: int = PART_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept, digest)`` for every row of ``docs(doc_id, text)``.

    ``kept`` holds the remaining bytes of the text in UTF-8, joined, and ``digest`` the SHA-256 of the
    whole text. Null texts are empty. Rows that
    share an id are one document as to what is earlier. Rows with a null id keep all their text and
    remove none from others.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "suffixes")
    shards = scratch.keep(write_shards(docs, scratch.folder("shards"), shard_bytes), "shard-list")
    count, total = shards.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_bytes"), F.lit(0))).first()
    tasks = shards.repartition(max(1, count)).select("path")
    log_bits = int(min(MAX_MAP, max(24, total.bit_length() - 2)))
    bit_map, crowded = repeated_marks(tasks, log_bits, count, part_bytes)
    if len(crowded):
        bit_map, _ = repeated_marks(tasks, log_bits, count, part_bytes, crowded)
    repeated = spark.sparkContext.broadcast(bit_map)
    parts = 1 + int(total // part_bytes)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                shard = Shard(path, crowded)
                rows = []
                for part, number, chosen, which in _sent(shard, repeated.value, parts):
                    # Documents are in the order of their ids, so a stretch's first mention is its earliest.
                    mention = chosen[np.unique(which, return_index=True)[1]]
                    first, marks = shard.ids[shard.doc[mention]], shard.marks[mention]
                    sizes = np.array([len(s) for s in number], np.uint32)
                    rows.append((path, part, b"".join(number), sizes.tobytes(), first.astype(np.int64).tobytes(), marks.tobytes()))
                columns = [pa.array(c) for c in zip(*rows)]
                if rows:
                    yield pa.RecordBatch.from_arrays(columns, ["path", "part", "text", "sizes", "docs", "marks"])

    answered = (
        tasks.mapInArrow(send, "path string, part long, text binary, sizes binary, docs binary, marks binary")
        .groupBy("part")
        .applyInPandas(_merge_part, "path string, part long, starts binary, first binary")
    )
    # Every shard has a row, also where nothing in it repeats.
    none = F.lit(None).cast("binary")
    whole = shards.select("path", F.lit(-1).cast("long").alias("part"), none.alias("starts"), none.alias("first"))

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(rows["path"].iloc[0], crowded)
        answers = {p: (s, f) for p, s, f in zip(rows["part"], rows["starts"], rows["first"]) if p >= 0}
        gone = _removed(shard, repeated.value, parts, answers)
        out, start = [], 0
        for doc_id, known, text, end in zip(shard.ids.tolist(), shard.known.tolist(), shard.texts, shard.ends.tolist()):
            mine = gone[start:end]
            spans = int(np.count_nonzero(mine[1:] & ~mine[:-1]) + (len(mine) > 0 and mine[0]))
            kept = np.frombuffer(text, np.uint8)[~mine].tobytes() if spans else text
            out.append((doc_id if known else None, len(text), len(text) - len(kept), spans, kept, sha256(text).digest()))
            start = end
        frame = pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "digest"])
        return frame.astype({"doc_id": "Int64"})

    return (
        answered.unionByName(whole)
        .groupBy("path")
        .applyInPandas(finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, digest binary")
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars`` to match.

    Characters that lose some of their bytes go entirely. Rows with a null id stay as they are.
    """

    @F.pandas_udf("string")
    def whole_characters(data: pd.Series) -> pd.Series:
        return data.map(lambda kept: kept.decode("utf-8", "ignore"))

    cleaned = remove_repeats(docs).filter("n_removed > 0").select("doc_id", "digest", "kept")
    cleaned = Scratch(docs.sparkSession, "suffixes").keep(cleaned.dropDuplicates(["doc_id", "digest"]), "cut")
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    # Whole rows in one column keep clear of the names used here.
    joined = docs.select(F.struct("*").alias("row"), "doc_id", digest).join(cleaned, ["doc_id", "digest"], "left")
    text = whole_characters(F.coalesce("kept", F.lit(b"")))
    changed = joined.select("row", F.when(F.col("kept").isNotNull(), text).alias("cut"))
    new = {"text": F.col("cut")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("cut").cast(docs.schema["n_chars"].dataType)
    old = {name: F.col("row").getField(name) for name in docs.columns}
    return changed.select(
        *[(F.when(F.col("cut").isNull(), old[c]).otherwise(new[c]) if c in new else old[c]).alias(c) for c in docs.columns]
    )


def run_documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing earlier documents' passages takes from every document, and a digest of the rest."""
    cleaned = remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
