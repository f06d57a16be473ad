"""Mixing of sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled, joined end to end and cut into blocks of equal length; a
source that is to give more than it has is shuffled anew and follows itself. The mix is a row of
slots, one block each. Slot ``n`` belongs to the source in whose share of the cumulative weights
the ``n``-th van der Corput point falls, so any stretch of the mix holds the sources very nearly in
their proportions. The ``k``-th slot of a source takes its ``k``-th block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.running import running_totals
from pulseframe.llm.storage import Scratch, sized
from pulseframe.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
EPOCHS = 1.5
MOST_EPOCHS = 2
BLOCK_WORDS = 1024
POINTS_AT_ONCE = 4096


def with_targets(sources: DataFrame, epochs: float = EPOCHS, most: int = MOST_EPOCHS) -> DataFrame:
    """``sources(weight, source_size, ...)`` with ``target``, the words that each is to give.

    Targets share ``epochs`` times all words by weight. None is above ``most`` times its source's
    size: what a source cannot give is shared among the others by weight, again and again until it fits.
    """
    limit = F.col("source_size") * most
    wanted = epochs * (sources.agg(F.sum("source_size")).first()[0] or 0)
    rate = 0.0
    while True:
        free = F.col("weight") * rate < limit
        weight, given = sources.agg(F.sum(F.when(free, F.col("weight"))), F.sum(F.when(~free, limit))).first()
        following = (wanted - (given or 0)) / weight if weight else rate
        if following <= rate:
            return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * rate))
        rate = following


def slots(sources: DataFrame, scratch: Scratch) -> DataFrame:
    """``(number, block, slot)``: where each block of ``sources(number, blocks, first_block)`` goes in the mix.

    The ``n``-th van der Corput point is ``n`` with its binary digits reversed. Reversing twice changes
    nothing, so each source lists the points in its share and reverses them to get its slots. Slots
    that would fall behind the last share stay empty.
    """
    count = sources.agg(F.sum("blocks")).first()[0] or 0
    digits = max(1, (count - 1).bit_length())
    end = F.col("first_block") + F.col("blocks") - 1
    parts = F.explode(F.sequence("first_block", end, F.lit(POINTS_AT_ONCE).cast("long"))).alias("start")
    points = (
        sources.filter("blocks > 0")
        .select("number", "first_block", end.alias("end"), parts)
        .repartition("start")
        .select("number", "first_block", F.explode(F.sequence("start", F.least("end", F.col("start") + POINTS_AT_ONCE - 1))).alias("point"))
    )
    turned = F.conv(F.reverse(F.lpad(F.bin("point"), digits, "0")), 2, 10).cast("long")
    ranked = running_totals(
        points.select("number", "first_block", turned.alias("slot")), ["number", "slot"], {"place": F.lit(1)}, scratch
    )
    return ranked.select("number", (F.col("place") - F.col("first_block")).alias("block"), "slot")


def mix_sources(documents: DataFrame, sources: DataFrame, scratch: Scratch, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Pieces of the mix: ``(slot, offset, row, doc_id, epoch, start, words)``.

    ``documents`` has ``row`` (unique), ``doc_id``, ``text_hash``, ``number`` and ``size``; ``sources`` has
    ``number``, ``source_size`` and ``target``. A piece is the ``words`` words from word ``start`` of a
    document; it lies ``offset`` words into its slot. Each source gives its target, rounded to whole words.
    """
    wanted = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.ceil(wanted / F.col("source_size"))).otherwise(0).cast("long")
    planned = scratch.keep(
        running_totals(
            sources.select(
                "number",
                "source_size",
                wanted.alias("wanted"),
                epochs.alias("epochs"),
                F.ceil(wanted / block_words).cast("long").alias("blocks"),
            ),
            ["number"],
            {"first_block": F.col("blocks"), "first_word": F.col("epochs") * F.col("source_size")},
            scratch,
        ),
        "plan",
    )
    repeated = (
        documents.filter("size > 0")
        .join(sized(planned.filter("epochs > 0")), "number")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("epochs") - 1)))
        .withColumn("shuffled", F.xxhash64("epoch", "doc_id", "text_hash"))
        .select("number", "epoch", "shuffled", "row", "doc_id", "size", "wanted", "first_word")
    )
    line = running_totals(repeated, ["number", "epoch", "shuffled", "row"], {"ahead": F.col("size")}, scratch)
    at, size = F.col("ahead") - F.col("first_word"), F.lit(block_words).cast("long")
    placed = line.select("number", "row", "doc_id", "epoch", at.alias("at"), F.least(at + F.col("size"), "wanted").alias("end"))
    block = F.explode(F.sequence(F.floor(F.col("at") / size), F.floor((F.col("end") - 1) / size))).alias("block")
    first = F.greatest("at", F.col("block") * size)
    return (
        placed.filter("at < end")
        .select("*", block)
        # Both sides grow with the documents, so neither is to be sent whole to every task.
        .join(slots(planned, scratch).hint("merge"), ["number", "block"])
        .select(
            "slot",
            (first - F.col("block") * size).alias("offset"),
            "row",
            "doc_id",
            "epoch",
            (first - F.col("at")).alias("start"),
            (F.least("end", (F.col("block") + 1) * size) - first).alias("words"),
        )
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row of ``docs(doc_id, text, source)``.

    Sources in order of name, null last, weigh 3, 1, 2, 3, 1, 2 and so on. ``taken`` counts the words
    that the mix takes from the document, twice if it takes them twice. Null and blank texts have no
    words, and rows that share an id are documents of their own. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    read = scratch.keep(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc_id"),
            "source",
            F.xxhash64("text").alias("text_hash"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    names = read.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = running_totals(names, [F.col("source").asc_nulls_last()], {"number": F.lit(1)}, scratch)
    weights = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("number") % len(WEIGHTS) + 1).cast("int"))
    sources = scratch.keep(numbered.withColumn("weight", weights), "sources")
    sources = scratch.keep(with_targets(sources), "targets")
    named = sized(sources.select(F.col("source").alias("name"), "number", "source_size", "target"))
    documents = scratch.keep(read.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name"), "documents")
    pieces = mix_sources(documents, sources, scratch)
    taken = documents.select("row", "doc_id", "size", "source_size", "target", F.lit(0).cast("long").alias("words"))
    return (
        taken.unionByName(pieces.select("row", "words"), allowMissingColumns=True)
        .groupBy("row")
        .agg(*[F.max(c).alias(c) for c in ("doc_id", "size", "source_size", "target")], F.sum("words").alias("taken"))
        .drop("row")
    )


def run_mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mixed_documents(spark.read.parquet(table_path(tables_dir, "documents")))
