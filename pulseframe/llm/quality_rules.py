"""Quality rules on documents and on the hosts that publish them.

Each document is measured against base rules. Failures are then added up per host,
every host's failure rate is shrunk towards the corpus rate by a beta prior fitted to
the spread of rates between hosts, and hosts whose shrunk rate is too high lose all
their documents. Everything is a Spark SQL expression; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.storage import Scratch, sized, small_enough
from pulseframe.sources.tables import table_path

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5
#: Copies of each host row in the shuffled join, so that one large host spreads over many tasks.
HOST_SALTS = 64

POSITION_BITS = 24
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body) -> Column:
    """``body`` of ``value`` with the value computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, WHITE_SPACE), lambda word: word != "")


def _repeated_window_words(words: Column, width: int = 3) -> Column:
    """Number of words inside windows of ``width`` words that occur at least twice.

    Most texts are done once their windows' hashes prove distinct. In the others, sorting numbers
    that hold a hash above a position leaves the windows that share a hash, and only those are
    sorted and compared by their words.
    """

    def hashes(ws: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(ws) - width)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(ws, i + k) for k in range(width)]))

    def marks(hashed: Column) -> Column:
        return F.sort_array(
            F.transform(hashed, lambda h, i: F.shiftleft(h, POSITION_BITS).bitwiseOR(i.cast("long")))
        )

    def sharing(marks: Column) -> Column:
        top = lambda mark: F.shiftright(mark, POSITION_BITS)
        near = lambda mark, i: top(mark).eqNullSafe(top(F.get(marks, i + 1))) | top(mark).eqNullSafe(
            top(F.get(marks, i - 1))
        )
        return F.transform(
            F.filter(marks, near), lambda mark: mark.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")
        )

    def windows(ws: Column, starts: Column) -> Column:
        return F.transform(
            starts, lambda i: F.struct(F.concat_ws(" ", *[F.get(ws, i + k) for k in range(width)]).alias("window"), i.alias("at"))
        )

    def repeated_starts(pairs: Column) -> Column:
        def repeated(pair: Column, i: Column) -> Column:
            before, after = F.get(pairs, i - 1)["window"], F.get(pairs, i + 1)["window"]
            return pair["window"].eqNullSafe(before) | pair["window"].eqNullSafe(after)

        return F.sort_array(F.transform(F.filter(pairs, repeated), lambda pair: pair["at"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(width)), F.lit(width)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def compare(ws: Column, hashed: Column) -> Column:
        # A text with more words than positions fit in a mark compares all its windows.
        starts = F.when(F.size(ws) < 1 << POSITION_BITS, _let(marks(hashed), sharing)).otherwise(
            F.sequence(F.lit(0), F.size(ws) - width)
        )
        return _let(F.sort_array(windows(ws, starts)), lambda p: _let(repeated_starts(p), covered))

    def count(ws: Column) -> Column:
        found = _let(
            hashes(ws), lambda hs: F.when(F.size(F.array_distinct(hs)) < F.size(hs), compare(ws, hs)).otherwise(0)
        )
        return F.when(F.size(ws) >= width, found).otherwise(0)

    return _let(words, count)


def measure(text: Column) -> Column:
    """Struct of the base measures of a text; a null text has no words."""
    text = F.coalesce(text, F.lit(""))

    def lines_again(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        _words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _let(lines, lines_again).cast("long").alias("n_dup_lines"),
            _repeated_window_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def _fails(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _content() -> Column:
    """Hash of what a verdict depends on; tells apart rows that share an id."""
    return F.xxhash64(F.coalesce("text", F.lit("")), "source")


def measured(docs: DataFrame) -> DataFrame:
    """``(doc_id, host, content, <measures>, base_failed)`` for every row of ``docs(doc_id, source, text)``."""
    return (
        docs.select("doc_id", F.col("source").alias("host"), _content().alias("content"), measure(F.col("text")).alias("m"))
        .select("doc_id", "host", "content", *[f"m.{name}" for name in MEASURES])
        .withColumn("base_failed", _fails(F.col("n_words"), F.col("n_repeat_words")))
    )


def host_verdicts(rows: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """``(host, n_docs, n_failed, failure_rate, host_failed)`` from ``rows(host, base_failed)``.

    The beta prior has the mean of the pooled failure rate and the strength that matches the
    variance between hosts beyond what chance explains, so small hosts lean on the corpus and
    large ones on their own record. Rows without a host are judged on their own only.
    """
    hosts = (
        rows.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    )
    n, rate = F.col("n_docs"), F.col("n_failed") / F.col("n_docs")
    pooled = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.sum("n_docs").alias("total"),
        F.sum(n * rate * rate).alias("squares"),
        F.sum(n * n).cast("double").alias("n_squares"),
        F.count(F.lit(1)).alias("hosts"),
    )
    # Method of moments: expected weighted spread = mean(1-mean) * [(hosts-1) + rho * (total - n_squares/total - hosts + 1)].
    unit = F.col("mean") * (1 - F.col("mean"))
    spread = F.col("squares") - F.col("total") * F.col("mean") * F.col("mean")
    room = F.col("total") - F.col("n_squares") / F.col("total") - F.col("hosts") + 1
    rho = F.when((unit > 0) & (room > 0), (spread / unit - (F.col("hosts") - 1)) / room)
    bounded = F.greatest(F.lit(1e-4), F.least(F.lit(0.99), F.coalesce(rho, F.lit(0.99))))
    prior = pooled.select("mean", ((1 - bounded) / bounded).alias("strength"))
    return (
        hosts.join(F.broadcast(prior))
        .withColumn("failure_rate", (F.col("n_failed") + F.col("mean") * F.col("strength")) / (n + F.col("strength")))
        .withColumn("host_failed", F.col("failure_rate") > max_rate)
        .drop("mean", "strength")
    )


def _judged(docs: DataFrame, max_host_rate: float) -> DataFrame:
    scratch = Scratch(docs.sparkSession, "quality-rules")
    rows = scratch.keep(measured(docs), "measured")
    failed = scratch.keep(host_verdicts(rows, max_host_rate).filter("host_failed").select("host"), "failed-hosts")
    failed = failed.withColumn("host_failed", F.lit(True))
    if small_enough(failed):
        joined = rows.join(F.broadcast(failed), "host", "left")
    else:
        salts = F.explode(F.sequence(F.lit(0), F.lit(HOST_SALTS - 1)))
        salted = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(HOST_SALTS)).cast("int"))
        joined = salted.join(failed.withColumn("salt", salts), ["host", "salt"], "left").drop("salt")
    kept = ~F.col("base_failed") & F.col("host_failed").isNull()
    return joined.withColumn("kept", kept)


def judge(docs: DataFrame, max_host_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Base measures of every row of ``docs`` with ``kept``: neither the row nor its host failed.

    Null texts have no words and fail; repeated rows count, and are returned, as often as they occur.
    """
    return _judged(docs, max_host_rate).select("doc_id", *MEASURES, "base_failed", "kept")


def keep_passing(docs: DataFrame, max_host_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """``docs`` without the documents that fail.

    Rows that share an id are judged one by one. Rows with a null id are judged by the base rules only.
    """
    failed = _judged(docs, max_host_rate).filter("NOT kept AND doc_id IS NOT NULL")
    failed = failed.select(F.col("doc_id").alias("failed_id"), F.col("content").alias("failed_content")).distinct()
    failed = sized(Scratch(docs.sparkSession, "quality-rules").keep(failed, "failed-documents"))
    nameless = _let(measure(F.col("text")), lambda m: ~_fails(m["n_words"], m["n_repeat_words"]))
    same = (F.col("doc_id") == F.col("failed_id")) & (_content() == F.col("failed_content"))
    return docs.join(failed, same, "left_anti").filter(F.when(F.col("doc_id").isNull(), nameless).otherwise(True))


def run_document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base measures and verdict of every document."""
    return judge(spark.read.parquet(table_path(tables_dir, "documents")))
