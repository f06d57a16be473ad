"""Text operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer as FullTokenizer

from pulseframe.llm import bpe, packing, quality_classifier, quality_rules, sharding, simhash, suffix_dedup

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Null, empty, blank, very long, repeated, nearly equal and plain texts, some with odd ids."""
    base = sentence(1, 400)
    near = [base.replace(base.split()[n], f"other{n}", 1) for n in range(30)]
    texts = [None, "", " \n\t ", "one", "Two words", "é\u00a0中文 😀 \u0085 x", "a" * 3000, sentence(2, 30_000)]
    texts += [base, base, *near, "same line\n" * 40, sentence(3, 60) + "\n" + base[500:700], base[10:59], base[10:60]]
    # The extra columns carry names that the operators use themselves.
    found = [(n, text, "host" if n % 3 else None, n, "kept") for n, text in enumerate(texts)]
    return found + [(len(found), base, "host", None, None), (None, base, "x", 1, "n"), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, kept string").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def plain_fingerprint(text: str | None) -> int:
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(links: dict[int, set[int]]) -> dict[int, int]:
    found: dict[int, int] = {}
    for start in sorted(links):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += links[node]
    return found


@pytest.mark.parametrize("bucket_limit", [simhash.BUCKET_LIMIT, 3])
def test_fingerprint_groups_are_exact(docs, rows, bucket_limit):
    got = simhash.near_duplicate_groups(docs, bucket_limit=bucket_limit).collect()
    assert len(got) == len(rows)
    prints = {row[0]: plain_fingerprint(row[1]) for row in rows if row[0] is not None}
    links = {a: {b for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4} for a in prints}
    groups = components(links)
    assert {r["doc_id"]: (r["bits"] % 2**64, r["component_id"]) for r in got if r["doc_id"] is not None} == {
        i: (prints[i], groups[i]) for i in prints
    }
    assert len(set(groups.values())) < len(groups)


def test_masks_cover_every_difference_within_the_radius():
    masks, rng = simhash.covering_masks(4), random.Random(5)
    assert len(masks) == 31
    for _ in range(3000):
        difference = sum(1 << b for b in rng.sample(range(64), rng.randrange(5)))
        assert any(mask & difference == 0 for mask in masks)


def test_one_document_stays_per_group(docs, empty):
    kept = simhash.keep_one_per_group(docs).collect()
    groups = {r["component_id"] for r in simhash.near_duplicate_groups(docs).collect() if r["doc_id"] is not None}
    assert {r["doc_id"] for r in kept if r["doc_id"] is not None} == groups
    assert simhash.keep_one_per_group(empty).count() == 0


def plain_measures(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return len(words), sum(map(len, words)), len(symbols), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_match_plain_counts(docs, rows, empty):
    got = quality_rules.judge(docs).select("doc_id", *quality_rules.MEASURES, "base_failed").collect()
    measures = [(row[0], *plain_measures(row[1])) for row in rows]
    want = [(*m, m[1] < 50 or 100 * m[5] > 50 * m[1]) for m in measures]
    assert sorted(str(tuple(r)) for r in got) == sorted(map(str, want))
    assert quality_rules.judge(empty).count() == 0


def test_hosts_with_mostly_failures_lose_all_documents(spark):
    good, bad = sentence(4, 80), "short"
    rows = [(n, good if n % 10 else bad, "fine") for n in range(100)]
    rows += [(100 + n, bad if n % 10 else good, "awful") for n in range(100)] + [(200, good, "new")]
    kept = {r["doc_id"] for r in quality_rules.keep_passing(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {n for n in range(100) if n % 10} | {200}


@pytest.mark.parametrize("part_bytes", [40_000, 1000])
def test_repeats_are_removed_as_by_brute_force(docs, rows, empty, part_bytes):
    named = [(i, (text or "").encode()) for i, text, *_ in rows if i is not None]
    first: dict[bytes, int] = {}
    for i, data in named:
        for n in range(len(data) - 49):
            first.setdefault(data[n : n + 50], i)
    got = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(docs, shard_bytes=50_000, part_bytes=part_bytes).collect()}
    for i, data in named:
        gone = np.zeros(len(data), bool)
        for n in range(len(data) - 49):
            if first[data[n : n + 50]] < i:
                gone[n : n + 50] = True
        kept = bytes(b for b, out in zip(data, gone) if not out)
        spans = int(np.diff(gone.astype(int), prepend=0).clip(0).sum())
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(data), int(gone.sum()), spans)
        assert bytes(got[i]["kept"]) == kept
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_surroundings_of_a_frequent_string_spread_over_merge_parts(spark, scratch_dir):
    rng = random.Random(6)
    around = ["".join(rng.choices("abcdefghij ", k=90)) for _ in range(1200)]
    texts = [(n, a + "All rights reserved by the owners." + b) for n, (a, b) in enumerate(zip(around, around[600:]))]
    shards = suffix_dedup.write_shards(spark.createDataFrame(texts, "doc_id long, text string"), scratch_dir, 30_000)
    paths = [r["path"] for r in shards.collect()]
    tasks = spark.createDataFrame([(p,) for p in paths], "path string")
    _, crowded = suffix_dedup.repeated_marks(tasks, 24, len(paths), 4000)

    def largest(marks: np.ndarray) -> int:
        together = Counter()
        for path in paths:
            shard = suffix_dedup.Shard(path, marks)
            for mark, stretch in {*zip(shard.marks.tolist(), shard.stretches(np.arange(len(shard.marks))))}:
                together[mark] += len(stretch)
        return max(together.values())

    assert largest(suffix_dedup.NO_MARKS) > 8000 >= largest(crowded)


def test_a_failing_row_takes_no_other_with_its_id(spark):
    rows = [(n, sentence(n, 80), "fine") for n in range(40)] + [(1, "short", "fine")]
    kept = quality_rules.keep_passing(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(map(tuple, kept)) == sorted(rows[:-1])


def test_repeats_at_the_end_of_the_last_document_go(spark):
    shared = sentence(9, 30)
    frame = spark.createDataFrame([(1, shared), (2, "new " + shared)], "doc_id long, text string")
    got = {r["doc_id"]: bytes(r["kept"]) for r in suffix_dedup.remove_repeats(frame.coalesce(1)).collect()}
    assert got == {1: shared.encode(), 2: b"new "}


def test_suffixes_are_sorted_with_their_common_prefixes():
    for data in (b"banana" * 9 + b"\0\0\0", b"a" * 70, bytes(random.Random(1).choices(b"ab\0", k=400))):
        array = np.frombuffer(data, np.uint8)
        order = suffix_dedup.suffix_array(array)
        assert order.tolist() == sorted(range(len(data)), key=lambda n: data[n:])
        shared = suffix_dedup.common_prefixes(array, order, 50, lanes=3)
        pairs = [(data[a:], data[b:]) for a, b in zip(order, order[1:])]
        assert shared[1:].tolist() == [min(50, len(os.path.commonprefix(pair))) for pair in pairs]


def test_transducer_encodes_like_the_library_and_decodes_back(docs, rows):
    with open(RANKS, "rb") as file:
        ranks = bpe.read_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    small, rng = bpe.Tokenizer(ranks), random.Random(2)
    small.transducer.max_moves = 500
    for _ in range(400):
        text = "".join(rng.choices(["th", "e", " ", "\n", "ing", "é", "中", "😀", "12", "'s", "aa", "   "], k=25))
        ids = small.encode(text)
        assert ids == library.encode_ordinary(text)
        assert "".join(small.decode(ids)) == text
        decoder = bpe.StreamDecoder(small.transducer.tokens)
        assert "".join([decoder.feed([i]) for i in ids]) + decoder.close() == text
    for r in bpe.encode_documents(docs.filter("doc_id IS NOT NULL"), RANKS).collect():
        text = rows[r["doc_id"]][1] or ""
        assert r["ids"] == library.encode_ordinary(text) and r["decoded_sha256"] == sha256(text.encode()).hexdigest()


def test_packing_places_every_token_once(docs, rows, empty):
    tokenizer = FullTokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(docs.filter("doc_id IS NOT NULL"), VOCABULARY).collect()
    by_document, by_sequence = {}, {}
    for p in pieces:
        by_document.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for i, text, *_ in rows[:-2]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for p in sorted(by_document[i], key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            assert p["ids_crc32"] == crc32(ids[at : at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack_documents(empty, VOCABULARY).count() == 0


def test_patterns_hold_the_demand_in_few_sequences():
    rng = random.Random(3)
    demand = Counter(rng.randrange(1, 65) for _ in range(20_000))
    plan = packing.solve_patterns(demand, 64)
    packed = Counter()
    for pattern, uses in plan:
        assert sum(size * n for size, n in pattern.items()) <= 64
        packed.update({size: n * uses for size, n in pattern.items()})
    assert packed == demand
    assert sum(uses for _, uses in plan) <= 1.01 * sum(size * n for size, n in demand.items()) / 64 + 1


def test_classifier_orders_grades_of_unseen_texts():
    rng = random.Random(4)
    extra = {0: ["vile", "nasty"], 1: ["click###", "buy$$$"], 2: []}

    def text(grade: int) -> str:
        words = rng.choices(WORDS, k=60)
        return " ".join(words + rng.choices(extra[grade], k=8) if extra[grade] else words)

    grades = np.array([rng.choices([0, 1, 2], [1, 1, 6])[0] for _ in range(900)])
    texts = [text(g) for g in grades]
    model = quality_classifier.fit_ordinal(texts[:600], grades[:600])
    assert (np.diff(model.thresholds) >= 0).all()
    good = np.array([model.at_least(t)[-1] >= 0.5 for t in texts[600:]])
    assert (good == (grades[600:] == 2)).mean() > 0.95


def test_scores_cover_odd_rows(docs, rows, empty):
    model = quality_classifier.fit_ordinal([], np.array([]))
    scored = quality_classifier.score(docs, model)
    assert scored.count() == len(rows) and set(docs.columns) < set(scored.columns)
    assert quality_classifier.score(empty, model).count() == 0


def test_slots_are_even_and_mostly_stay_when_a_shard_leaves(docs, rows):
    names = [f"s{n}" for n in range(10)]
    before, after = sharding.fill_slots(names, 1009), sharding.fill_slots(names[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.2 * 1009
    placed = sharding.place(docs, "doc_id", names, 1009).collect()
    assert len(placed) == len(rows) and all(r["shard"] == names[before[r["slot"]]] for r in placed)


def test_frequent_pieces_are_encoded_once(monkeypatch):
    monkeypatch.setattr(bpe, "MAX_CACHED_PIECES", 4)
    tokenizer, encoded = bpe.Tokenizer({bytes((n,)): n for n in range(256)}), Counter()
    encode = tokenizer.transducer.encode

    def counted(piece: bytes) -> tuple[int, ...]:
        encoded[piece] += 1
        return encode(piece)

    monkeypatch.setattr(tokenizer.transducer, "encode", counted)
    text = " ".join(f"{letter * 3} often" for letter in "abcdefghijkl")
    assert bytes(tokenizer.encode(text)) == text.encode()
    assert encoded[b" often"] == 1
