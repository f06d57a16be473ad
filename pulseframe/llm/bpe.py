"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A token sequence is the encoding of its bytes exactly if every two neighbours are the
encoding of theirs. So the encoding of each prefix of a text has one last token, found
from the encodings of shorter prefixes. Reading byte by byte, only prefixes that a longer
token could still continue matter; tokens on which all of those agree are final and are
emitted. What remains (the last emitted token and the few bytes after it) is the state.
States and moves are worked out when first needed and then looked up.
"""

from __future__ import annotations

import gc
import os
from base64 import b64decode
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.sources.tables import table_path

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_MOVES = 600_000
MAX_CACHED_PIECES = 400_000
LONGEST_CACHED_PIECE = 40
DECODE_BLOCK = 1 << 16
BYTES = [bytes((n,)) for n in range(256)]


Prefixes = list[tuple[int, tuple[int, ...]]]


class Transducer:
    """Encoder of single pieces of text, compiled lazily from the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int], max_moves: int = MAX_MOVES):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: Tokens and openings of longer tokens: the rank (-1 for none), and whether a longer token opens so.
        self.parts = {token[:n]: (-1, True) for token in ranks for n in range(1, len(token))}
        self.parts.update({token: (rank, token in self.parts) for token, rank in ranks.items()})
        self.max_moves = max_moves
        self._pairs: dict[int, bool] = {}
        self._splits: dict[int, tuple[int, int] | None] = {}
        self._reset()

    def _reset(self) -> None:
        self._numbers: dict[tuple[int | None, bytes], int] = {(None, b""): 0}
        #: Per state: last emitted token, bytes since then, and the prefixes of those bytes that a
        #: token may still continue, as their length and the tokens they consist of.
        self._states: list[tuple[int | None, bytes, Prefixes]] = [(None, b"", [(0, ())])]
        self._moves: dict[int, tuple[int, tuple[int, ...]]] = {}

    def _split(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a byte or a token that merges never make."""
        if token not in self._splits:
            text = self.tokens[token]
            parts = [text[i : i + 1] for i in range(len(text))]
            while len(parts) > 2:
                ranks = [self.ranks.get(a + b, token) for a, b in zip(parts, parts[1:])]
                rank = min(ranks)
                if rank >= token:
                    break
                at = ranks.index(rank)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._splits[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self._splits[token]

    def _apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay apart: no merge across their border ever comes first.

        Undoing merges from the last one backwards shows all pairs of parts that met at the border,
        each until the next merge on either side. Equal ranks merge from the left.
        """
        tokens, rank_of, until = self.tokens, self.ranks.get, len(self.ranks)
        while True:
            joined = rank_of(tokens[left] + tokens[right])
            if joined is not None and joined < until:
                return False
            left_parts, right_parts = self._split(left), self._split(right)
            if left_parts and (left > right or not right_parts):
                until, left = left, left_parts[1]
            elif right_parts:
                until, right = right + 1, right_parts[0]
            else:
                return True

    def _follows(self, before: int | None, token: int) -> bool:
        if before is None:
            return len(self.tokens[token]) == 1 or self._split(token) is not None
        known = self._pairs.get(before << 32 | token)
        if known is None:
            known = self._pairs[before << 32 | token] = self._follows(None, token) and self._apart(before, token)
        return known

    def _extended(self, state: int, byte: int) -> tuple[int, ...]:
        """Tokens of a state's bytes and one more."""
        before, pending, prefixes = self._states[state]
        text, rank_of, pairs = pending + BYTES[byte], self.ranks.get, self._pairs
        for start, path in prefixes:
            token = rank_of(text[start:])
            if token is not None:
                last = path[-1] if path else before
                known = None if last is None else pairs.get(last << 32 | token)
                if known or (known is None and self._follows(last, token)):
                    return (*path, token)
        raise ValueError(f"the vocabulary has no encoding of {text!r}")

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        before, pending, prefixes = self._states[state]
        text, part_of, pairs = pending + BYTES[byte], self.parts.get, self._pairs
        # One look at each part tells both whether it ends the tokens here and whether it may go on.
        whole, alive = None, []
        for prefix in prefixes:
            start, path = prefix
            part = part_of(text[start:])
            if part is None:
                continue
            token, opens = part
            if opens:
                alive.append(prefix)
            if whole is None and token >= 0:
                last = path[-1] if path else before
                known = None if last is None else pairs.get(last << 32 | token)
                if known or (known is None and self._follows(last, token)):
                    whole = (*path, token)
        if whole is None:
            raise ValueError(f"the vocabulary has no encoding of {text!r}")
        final = len(whole)
        for _, path in alive:
            final = min(final, len(path))
            while path[:final] != whole[:final]:
                final -= 1
            if not final:
                break
        emitted = whole[:final]
        cut = sum([len(self.tokens[token]) for token in emitted])
        following = (emitted[-1] if emitted else before, text[cut:])
        number = self._numbers.setdefault(following, len(self._states))
        if number == len(self._states):
            alive.append((len(text), whole))
            self._states.append((*following, [(end - cut, path[final:]) for end, path in alive]))
        move = self._moves[state << 8 | byte] = (number, emitted)
        return move

    def encode(self, piece: bytes) -> tuple[int, ...]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return (whole,)
        if not piece:
            return ()
        if len(self._moves) > self.max_moves:
            self._reset()
        if len(self._pairs) > self.max_moves:
            self._pairs.clear()
        state, out, moves = 0, [], self._moves
        for byte in piece[:-1]:
            move = moves.get(state << 8 | byte) or self._move(state, byte)
            state = move[0]
            if move[1]:
                out += move[1]
        # Nothing follows the last byte, so no state is made for it.
        return (*out, *self._extended(state, piece[-1]))


class StreamDecoder:
    """Turns token ids into text as they come, holding back characters that are still incomplete."""

    def __init__(self, tokens: dict[int, bytes]):
        self._token = tokens.__getitem__
        self._held = b""

    @staticmethod
    def _complete(data: bytes) -> int:
        """Length of ``data`` without an unfinished character at its end."""
        for back in range(1, min(4, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:
                needed = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                return len(data) - back if needed > back else len(data)
            if byte < 0x80:
                break
        return len(data)

    def feed(self, ids: Iterable[int]) -> str:
        data = self._held + b"".join(map(self._token, ids))
        end = self._complete(data)
        self._held = data[end:]
        return data[:end].decode("utf-8", "replace")

    def close(self) -> str:
        held, self._held = self._held, b""
        return held.decode("utf-8", "replace")


class Tokenizer:
    """Splits text by a pattern and encodes each match on its own."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer = Transducer(ranks)
        self._split = regex.compile(pattern).findall
        #: Pieces encoded lately, and those before them, so that frequent ones are not forgotten.
        self._known: dict[str, tuple[int, ...]] = {}
        self._earlier: dict[str, tuple[int, ...]] = {}

    def _encode(self, piece: str) -> tuple[int, ...]:
        ids = self._earlier.get(piece) or self.transducer.encode(piece.encode("utf-8"))
        if len(piece) <= LONGEST_CACHED_PIECE:
            if len(self._known) >= MAX_CACHED_PIECES:
                self._earlier, self._known = self._known, {}
            self._known[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        known = self._known.get
        return list(chain.from_iterable([known(piece) or self._encode(piece) for piece in self._split(text)]))

    def decode(self, ids: list[int]) -> Iterator[str]:
        decoder = StreamDecoder(self.transducer.tokens)
        for first in range(0, len(ids), DECODE_BLOCK):
            yield decoder.feed(ids[first : first + DECODE_BLOCK])
        yield decoder.close()


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks from a file with one base64 token and its rank per line."""
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


@lru_cache(maxsize=2)
def tokenizer_of(lines: bytes) -> Tokenizer:
    return Tokenizer(read_ranks(lines))


def encode_documents(docs: DataFrame, rank_file: str, with_ids: bool = True) -> DataFrame:
    """Token ids of every row of ``docs(doc_id, text)`` and what decoding them gives back.

    Returns ``doc_id, n_tokens, ids_sha256`` (of the decimal ids joined by commas), ``decoded_sha256``
    and, on request, ``ids``. A null text counts as empty; repeated rows are encoded each.
    """
    with open(rank_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(shared.value)
        decimal = {token: str(token) for token in tokenizer.transducer.tokens}.__getitem__
        # The transducer holds millions of small tuples and no cycles.
        gc.disable()
        for batch in batches:
            counts, digests, decoded, rows = [], [], [], []
            for text in batch.column("text"):
                ids = tokenizer.encode(text.as_py() or "")
                back = sha256()
                for part in tokenizer.decode(ids):
                    back.update(part.encode("utf-8"))
                counts.append(len(ids))
                digests.append(sha256(",".join(map(decimal, ids)).encode()).hexdigest())
                decoded.append(back.hexdigest())
                if with_ids:
                    rows.append(ids)
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.string())]
            columns += [pa.array(decoded, pa.string())] + [pa.array(rows, pa.list_(pa.int32()))] * with_ids
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(encode, schema + (", ids array<int>" if with_ids else ""))


def run_encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, id digest and round-trip digest of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return encode_documents(documents, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), with_ids=False)
