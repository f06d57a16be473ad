"""Source mixing, whitening and ranked search against brute-force versions on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseframe.llm import mixing, ranked_search, sharding, suffix_dedup, whitening
from pulseframe.llm.running import running_totals
from pulseframe.llm.storage import Scratch

WORDS = [f"w{n}" for n in range(60)]


def text(seed: int, length: int) -> str:
    rng = random.Random(seed)
    # Low numbers are common words, high ones rare.
    return " ".join(WORDS[int(len(WORDS) * rng.random() ** 3)] for _ in range(length))


@pytest.fixture(scope="module")
def rows():
    found = [(n, text(n, 5 + 7 * n % 90), f"s{n % 5}", n, "x") for n in range(300)]
    found += [(300 + n, text(900, 40), "s0", n, "x") for n in range(60)]  # equal texts, one hot source
    found += [(400, None, "s1", 1, None), (401, "", "s2", 1, None), (402, " \t\n", None, 1, None), (403, text(1, 9), None, 1, None)]
    found += [(404, text(2, 30_000), "s3", 1, None), (None, text(3, 50), "s3", None, None), (5, text(4, 50), "s0", 1, None)]
    found += [(405, "É÷-W1 w1-W2\u0000w2_W3 ５ ñandú", "", 1, None)]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The extra columns carry names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row int, number string").repartition(5)


def test_running_totals_follow_the_order(spark, docs):
    got = running_totals(docs.select("doc_id", "row"), ["doc_id", "row"], {"ahead": F.lit(2)}, Scratch(spark, "test"))
    found = sorted(got.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"], r["row"]))
    assert [r["ahead"] for r in found] == [2 * n for n in range(docs.count())]


def test_mix_meets_its_targets(docs, rows):
    got = mixing.mixed_documents(docs).collect()
    sizes = [(r[0], r[2], len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))) for r in rows]
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((i, n) for i, _, n in sizes)
    source = defaultdict(int)
    for _, name, size in sizes:
        source[name] += size
    names = sorted((n for n in source if n is not None)) + [None]
    weight = {name: (3, 1, 2)[n % 3] for n, name in enumerate(names)}
    low, high = 0.0, 1e9
    for _ in range(200):  # the rate at which targets, cut to twice the size, add up to 150 %
        rate = (low + high) / 2
        low, high = (low, rate) if sum(min(2 * source[n], rate * weight[n]) for n in names) > 1.5 * sum(source.values()) else (rate, high)
    wanted = {name: min(2 * source[name], low * weight[name]) for name in names}
    of = {(i, n): name for i, name, n in sizes}
    taken = defaultdict(int)
    for r in got:
        name = of[r["doc_id"], r["size"]]
        assert r["source_size"] == source[name] and r["target"] == pytest.approx(wanted[name])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[name] += r["taken"]
    assert all(abs(taken[name] - wanted[name]) <= 1 for name in names)
    assert Counter(got) == Counter(mixing.mixed_documents(docs.repartition(3)).collect())


def test_mix_fills_slots_evenly_and_in_turn(spark):
    sizes = {0: 9000, 1: 3000, 2: 60}
    documents = [(n * 1000 + i, n, size // 30) for n, size in sizes.items() for i in range(30)]
    frame = spark.createDataFrame(documents, "row long, number long, size long").selectExpr("*", "row AS doc_id", "row AS text_hash")
    targets = {0: 8000.0, 1: 6000.0, 2: 61.0}
    sources = spark.createDataFrame([(n, s, targets[n]) for n, s in sizes.items()], "number long, source_size long, target double")
    pieces = mixing.mix_sources(frame, sources, Scratch(spark, "test"), block_words=50).toPandas()
    size, number = ({row[0]: row[at] for row in documents} for at in (2, 1))
    assert (pieces["start"] + pieces["words"] <= pieces["row"].map(size)).all()
    # Words of a document that are taken in one epoch are taken once, and every slot is filled from its start on.
    covered = Counter((r.row, r.epoch, w) for r in pieces.itertuples() for w in range(r.start, r.start + r.words))
    assert set(covered.values()) == {1}
    for _, slot in pieces.sort_values("offset").groupby("slot"):
        assert list(slot["offset"]) == [0, *slot["words"].cumsum()[:-1]]
        assert slot["row"].map(number).nunique() == 1
    by_slot = pieces.assign(source=pieces["row"].map(number)).sort_values("slot")
    words = by_slot.groupby("source")["words"].sum()
    assert dict(words) == {n: int(t) for n, t in targets.items()}
    first = by_slot[by_slot["slot"] < by_slot["slot"].max() / 4]
    share = first[first["source"] == 0]["words"].sum() / first["words"].sum()
    assert abs(share - 8000 / 14061) < 0.05


def spread_out(kind: str) -> np.ndarray:
    rng = np.random.default_rng(4)
    return {
        "plain": lambda: rng.standard_normal((400, 48)) * np.linspace(1, 5, 48),
        "few rows": lambda: rng.standard_normal((4, 12)),
        "constant and repeated columns": lambda: rng.standard_normal((90, 3)) @ rng.integers(0, 2, (3, 20)),
        "equal spreads": lambda: np.eye(40)[np.arange(400) % 40],
    }[kind]()


@pytest.mark.parametrize("kind", ["plain", "few rows", "constant and repeated columns", "equal spreads"])
def test_axes_match_a_full_decomposition(kind):
    rows = spread_out(kind)
    rows = rows - rows.mean(axis=0)
    product = lambda p: (rows.T @ (rows @ p), float((rows @ p) @ (rows @ p)))
    wanted = min(32, rows.shape[1])
    squares, axes = whitening.leading_axes(product, float((rows**2).sum()), rows.shape[1], wanted)
    expected = np.linalg.eigvalsh(rows.T @ rows)[::-1][:wanted]
    assert np.allclose(squares, expected, atol=1e-11 * expected[0])
    assert np.allclose(axes @ axes.T, np.eye(wanted), atol=1e-12)
    assert np.allclose(rows.T @ (rows @ axes.T), axes.T * expected, atol=1e-10 * expected[0])


def test_whitened_embeddings(spark):
    vectors = [[float(x) for x in row] for row in spread_out("plain")]
    odd = [None, [None] * 48, [float("nan")] * 48, [float("inf"), *[0.0] * 47], [1.0, None, *[0.0] * 46]]
    rows = [(n, v, n) for n, v in enumerate([*vectors, *odd, vectors[0]])] + [(None, vectors[1], None), (3, vectors[2], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n long").repartition(4)
    got = whitening.whitened_embeddings(frame).toPandas()
    grid = np.floor(np.array([*vectors, vectors[0], vectors[1], vectors[2]], np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    assert len(got) == 32 * len(grid) and set(got["n"]) == {len(grid)} and got["identity_error"].max() < 1e-9
    deviations = ((len(grid) * grid - grid.sum(axis=0)) ** 2).sum(axis=1)
    assert Counter(got["deviation"]) == Counter({int(d): 32 * int((deviations == d).sum()) for d in deviations})
    centred = grid - grid.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(grid))
    one = got[got["vec_id"] == 7].sort_values("component")
    assert np.allclose(one["explained"], values[::-1][:32] / values.sum())
    assert np.allclose(np.abs(one["whitened"]), np.abs(centred[7] @ axes[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])), atol=1e-6)
    assert whitening.whitened_embeddings(frame.limit(0)).count() == 0
    # One vector, and equal ones, have no spread to scale.
    assert whitening.whitened_embeddings(frame.filter("vec_id = 9")).count() == 0


def ranked(rows, queries, top):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    held = [(r[0], Counter(terms(r[1]))) for r in rows if terms(r[1])]
    count, total = len(held), sum(sum(c.values()) for _, c in held)
    found_in = Counter(term for _, c in held for term in c)
    for item, query in queries:
        scores = []
        for doc, counts in held:
            spread = 50 + 50 * sum(counts.values()) * count // total
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * found_in[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * spread))
                for t in set(terms(query))
                if counts[t]
            )
            scores += [(-score, doc is None, doc)] if score else []
        yield from ((item, place, doc, -score) for place, (score, _, doc) in enumerate(sorted(scores)[:top], 1))


@pytest.mark.parametrize("cells", [ranked_search.SHARD_CELLS, 60 * 25])
def test_ranked_documents_are_exact(spark, docs, rows, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "SHARD_CELLS", cells)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 300)
    queries = [(n, text(5000 + n, 3 + n % 20)) for n in range(30)]
    queries += [(30, None), (31, ""), (32, "unknown"), (33, "W1, w1; ñandú!"), (34, "w59"), (35, text(900, 40))]
    frame = spark.createDataFrame(queries, "item_id long, text string")
    got = ranked_search.ranked_documents(docs, frame, top=20)
    assert Counter(tuple(r) for r in got.collect()) == Counter(ranked(rows, queries, 20))


def test_empty_tables(spark, docs):
    items = docs.selectExpr("doc_id AS item_id", "text").limit(3)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
    assert ranked_search.ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.limit(0)).count() == 0


def test_cut_passages_leave_other_columns_alone(spark):
    shared = text(77, 40)
    texts = [shared, f"ä {shared} end", None, "short", shared]
    rows = [(n, t, len(t or ""), f"k{n}", f"d{n}", n, None) for n, t in enumerate(texts)] + [(None, shared, 1, "k", "d", 9, 1)]
    columns = "doc_id long, text string, n_chars int, kept string, digest string, row int, cut int"
    docs = spark.createDataFrame(rows, columns)
    got = suffix_dedup.without_repeats(docs)
    assert got.columns == docs.columns
    expected = [(1, "ä  end", 6, *rows[1][3:]), (4, "", 0, *rows[4][3:])]
    left = [row for row in rows if row[0] not in (1, 4)]
    found = {row["row"]: tuple(row) for row in got.collect()}
    assert {n: r for n, r in found.items() if n not in (1, 4)} == {row[5]: row for row in left}
    # A space beside a passage goes with it if a repeated string covers it.
    assert found[4] == expected[1] and found[1][1].replace(" ", "") == "äend" and found[1][2] == len(found[1][1])


def test_shard_may_be_the_key(spark):
    frame = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "shard string")
    placed = sharding.place(frame, "shard", ["x", "y", "z"], 101).collect()
    owners = sharding.fill_slots(["x", "y", "z"], 101)
    assert len(placed) == 4 and all(r["shard"] == "xyz"[owners[r["slot"]]] for r in placed)
    expected = frame.selectExpr("CAST(pmod(xxhash64(shard), 101) AS INT) AS slot").collect()
    assert sorted(r["slot"] for r in placed) == sorted(r["slot"] for r in expected)
