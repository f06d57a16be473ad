"""Allow and block lists for web addresses, behind a blocked Bloom filter.

A list entry is a canonical address prefix: a host, which also covers its subdomains,
and the start of a path. Every address is turned into the entries that could cover it.
A blocked Bloom filter over the list, one 512-bit block per entry, drops nearly all of
those that are not listed; an exact hash join on the entry's text then removes the
filter's false positives. The filter's size is bounded, whatever the length of the list.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.storage import Scratch, sized
from pulseframe.sources.tables import table_path

WORDS_PER_BLOCK = 8
ENTRIES_PER_BLOCK = 32
#: Upper bound on the filter: 2 ** 20 blocks are 64 MB. Longer lists only pass more to the join.
MAX_BLOCKS = 1 << 20
LISTED = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text from the end of the host to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_list(spark: SparkSession, entries: Iterable[tuple[str, str]]) -> DataFrame:
    """``(entry, verdict)`` from pairs of verdict and entry, such as ``("block", "example.com/de/")``."""
    return spark.createDataFrame([(entry, verdict) for verdict, entry in entries], "entry string, verdict string")


def _block(entry: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(1), entry), F.lit(blocks)).cast("int")


def bloom_filter(entries: DataFrame, max_blocks: int = MAX_BLOCKS) -> np.ndarray:
    """Filter of ``entries(entry)`` as one row of eight 64-bit words per block, one bit set in each word."""
    blocks = max(1, min(max_blocks, entries.count() // ENTRIES_PER_BLOCK))
    words = F.sequence(F.lit(0), F.lit(WORDS_PER_BLOCK - 1))
    bits = (
        entries.select(_block(F.col("entry"), blocks).alias("block"), F.xxhash64("entry").alias("hash"))
        .select("block", "hash", F.explode(words).alias("word"))
        .groupBy("block", "word")
        .agg(F.expr("bit_or(shiftleft(1L, CAST(shiftright(hash, 6 * word) & 63 AS INT)))").alias("bits"))
    )
    table = np.zeros((blocks, WORDS_PER_BLOCK), np.int64)
    found = bits.toPandas()
    table[found["block"], found["word"]] = found["bits"]
    return table.view(np.uint64)


def _passes(spark: SparkSession, table: np.ndarray):
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def test(block: pd.Series, hashed: pd.Series) -> pd.Series:
        hashes = hashed.to_numpy(np.int64)[:, None] >> (6 * np.arange(WORDS_PER_BLOCK))
        words = shared.value[block.to_numpy()] >> (hashes & 63).astype(np.uint64)
        return pd.Series((words & np.uint64(1)).all(axis=1))

    return test


def covering_entries(addresses: DataFrame, entries: DataFrame) -> DataFrame:
    """``(host, path, entry)`` for each entry text that could cover an address and passes the filter."""
    shape = F.split("entry", "/", 2)
    lengths = entries.select(
        F.size(F.split(shape[0], r"\.")).alias("labels"), (F.length("entry") - F.length(shape[0])).alias("path")
    )
    limits = lengths.agg(F.max("labels"), F.collect_set("path")).first()
    labels, path_lengths = limits[0] or 0, sorted(limits[1])
    parts = F.split("host", r"\.")
    ends = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."),
    )
    starts = F.filter(F.array(*[F.lit(n) for n in path_lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    blocks = bloom_filter(entries)
    test = _passes(addresses.sparkSession, blocks)
    return (
        addresses.filter(F.lit(labels > 0))
        .select("host", "path", F.explode(ends).alias("end"), starts.alias("starts"))
        .select("host", "path", "end", F.explode("starts").alias("length"))
        .select("host", "path", F.concat("end", F.expr("substring(path, 1, length)")).alias("entry"))
        .filter(test(_block(F.col("entry"), len(blocks)), F.xxhash64("entry")))
    )


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    The longest entry of ``listed(entry, verdict)`` that covers an address decides; an entry listed
    with both verdicts blocks. Addresses that no entry covers get the verdict ``otherwise`` and a null
    rule; so do null addresses and those without ``://``, whose host and path are empty.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    rules = scratch.keep(
        listed.filter("entry IS NOT NULL").groupBy("entry").agg(F.max("verdict").alias("verdict")), "rules"
    )
    parted = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    addresses = parted.filter("host <> ''").select("host", "path").distinct()
    best = (
        covering_entries(addresses, rules.select("entry"))
        .join(sized(rules), "entry")
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("entry", "verdict"), F.struct(F.length("entry"), "entry")).alias("best"))
    )
    return parted.join(best, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("best.entry").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )


def run_page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the listed entries on the address of every page."""
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages")), url_list(spark, LISTED))
