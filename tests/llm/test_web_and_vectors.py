"""Archives, address lists and embedding groups against brute-force versions, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

import numpy as np

from pulseframe.llm import url_filter, vector_dedup, warc


def test_archived_pages_come_back_with_revisits(spark):
    long = "<p>" + "ü" * 200
    pages = [(3, "http://a/x y\n", long), (1, None, long), (2, "http://b", "tiny"), (4, "c", "tiny"), (5, "d", None), (None, "e", long), (6, "f", "x" * 3_000_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: tuple(r)[1:] for r in warc.archive_pages(frame).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        refers_to = 1 if page_id == 3 else None
        kind = "response" if refers_to is None else "revisit"
        assert got[page_id] == (len(payload), sha256(payload).hexdigest(), kind, refers_to)
    assert warc.archive_pages(frame.limit(0)).count() == 0


def test_rows_that_share_a_page_id_keep_their_own_payloads(spark):
    first, other = "a" * 200, "b" * 200
    frame = spark.createDataFrame([(1, "x", first), (2, "y", first), (2, "y", other)], "page_id long, url string, html string")
    got = {(r["page_id"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in warc.archive_pages(frame).collect()}
    digests = [sha256(text.encode()).hexdigest() for text in (first, other)]
    assert got == {(1, digests[0], "response", None), (2, digests[0], "revisit", 1), (2, digests[1], "response", None)}


def test_longest_entry_decides_an_address(spark):
    urls = ["http://A.Example.NET/en/1?x=/de/", "https://example.net/fr/", "http://notnet/en/", "x.net/", None, "a://net", "s://net/", "http://b.org/fr/a#b", "http://example.com/DE/", "http://www.example.com/de/z", "http://www.example.com/de/z"]
    frame = spark.createDataFrame([(n, u) for n, u in enumerate(urls)], "page_id long, url string")
    got = url_filter.judge_urls(frame, url_filter.url_list(spark, url_filter.LISTED)).collect()
    assert len(got) == len(urls)
    for r in got:
        url = urls[r["page_id"]] or ""
        rest = url.partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = []
        for verdict, entry in url_filter.LISTED:
            name, _, start = entry.partition("/")
            if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
                fits.append((len(entry), entry, verdict))
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict)
    nothing = url_filter.judge_urls(frame, url_filter.url_list(spark, []))
    assert {r["verdict"] for r in nothing.collect()} == {"allow"}


def test_embedding_groups_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(500, 24))
    vectors = [list(map(float, c + rng.normal(size=24) * 0.12)) for c in centres for _ in range(3)]
    vectors += [vectors[0]] * 40 + [[2 * x for x in vectors[1]], None, [0.0] * 24, [float("nan")] * 24, [None] * 24]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in vector_dedup.vector_groups(frame, shard_rows=600).collect()}
    assert len(got) == len(vectors)
    units = np.array(vectors[:-4])
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= 0.95
    want = near.sum(axis=1) - 1
    found = np.array([got[n]["n_links"] for n in range(len(units))])
    assert found.tolist() == want.tolist()
    smallest = np.arange(len(units))
    while (following := np.where(near, smallest, len(units)).min(axis=1)).tolist() != smallest.tolist():
        smallest = following
    assert [got[n]["component_id"] for n in range(len(units))] == smallest.tolist()
    assert all(got[n]["kept"] == (smallest[n] == n) for n in range(len(units)))
    for n in range(len(units), len(vectors)):
        assert (got[n]["n_links"], got[n]["component_id"], got[n]["kept"]) == (0, n, True)
    assert vector_dedup.vector_groups(frame.limit(0)).count() == 0


def test_rare_links_are_found_where_the_graph_is_broken():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1536, 64))
    # Only vectors that are not audited have a near copy in the graph.
    audited = np.linspace(0, 511, vector_dedup.AUDITED).astype(int)
    rare = np.setdiff1d(np.arange(512), audited)[::20]
    vectors[512 : 512 + len(rare)] = vectors[rare] + rng.normal(size=(len(rare), 64)) * 0.1
    units = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)
    graph = vector_dedup.SmallWorld(units[512:])
    links = graph.layers[-1].links
    links[links % 2 == 1] = -1
    row, to = graph.within(units[:512], 0.95)
    assert dict(zip(row.tolist(), to.tolist())) == {row: n for n, row in enumerate(rare)} and len(row) == len(rare)


def test_unrelated_vectors_are_searched_by_the_graph():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4608, 64))
    vectors[:512] = vectors[512:1024] + rng.normal(size=(512, 64)) * 0.2
    units = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)
    graph = vector_dedup.SmallWorld(units[512:])
    assert graph.beam_for(units[:512], 0.95)
    found = set(zip(*map(np.ndarray.tolist, graph.within(units[:512], 0.95))))
    want = set(zip(*map(np.ndarray.tolist, np.nonzero(units[:512] @ units[512:].T >= 0.95))))
    assert found <= want and len(found) >= 0.98 * len(want) > 400


def test_forest_joins_what_links_join():
    rng = np.random.default_rng(4)
    forest, root, kept = vector_dedup.Forest(300), list(range(300)), []
    for _ in range(6):
        a, b = rng.integers(300, size=(2, 40))
        kept += zip(*map(np.ndarray.tolist, forest.join(a, b)))
        for x, y in zip(a, b):
            low, high = sorted((root[x], root[y]))
            root = [low if r == high else r for r in root]
    assert forest.root.tolist() == root and len(kept) == 300 - len(set(root))
    again = vector_dedup.Forest(300)
    again.join(*np.array(kept).T)
    assert again.root.tolist() == root
