"""Quality rules whose limits follow from the documents themselves.

Every document is measured once. Its rates (symbols per word, say) then go into
quantile sketches, one for each language and source: counts of documents in
buckets whose bounds grow by a fixed ratio. Such sketches merge by addition, in
any order and with the same result, so a source with few documents is judged by
the merged sketch of its language, and a small language by that of all
documents. A document far outside the usual range of its sketch is dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winprob.session import fresh_dir, table_path

LEAST_WORDS = 10
MOST_REPEATED = 20   # percent of the words that may stand in repeated windows
WINDOW = 5
LEAST_DOCUMENTS = 100  # a sketch of fewer documents says too little; the next wider one counts
BUCKETS_PER_E = 50     # bucket bounds grow by 2 percent
REACH = 6              # quartile distances from the median that are still usual

# Rates of a document: the counts they divide, the distance from the usual range that
# is always allowed, and what chance adds to it (over the root of the divisor).
RATES = {
    "word_length": ("word_chars", "n_words", 1.0, 10.0),
    "symbols": ("n_symbols", "n_words", 0.1, 0.2),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.3, 0.5),
    "stutter": ("n_stutters", "n_words", 0.1, 0.3),
}

_SALTS = 64


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more in the text, from the hashes of all words."""
    starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
    windows = F.when(F.size(hashes) >= WINDOW, F.transform(
        starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])))

    def repeated(found: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _bind(placed, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, j: (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"])),
            lambda x: x["i"])))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, j: F.least(F.lit(WINDOW), F.get(starts, j + 1) - at))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    return F.coalesce(_bind(windows, lambda x: F.when(
        F.size(F.array_distinct(x)) < F.size(x), _bind(repeated(x), covered))), F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """Counts of every document's whole text, beside doc_id, lang and source.

    A null text is empty; null languages and sources count as ''. Words are
    runs of anything but ASCII white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` words in five-word
    windows found more than once, ``n_stutters`` words equal to the one before.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\x0b\f\r", text)
    words = F.array_remove(F.split(spaced, " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"),
                        F.coalesce("source", F.lit("")).alias("source"),
                        F.length(F.replace(spaced, F.lit(" "))).alias("word_chars"),
                        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
                        F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"), lines.alias("lines"))
    # The arrays are read several times, so they are columns of their own first.
    hashes, lines = F.col("hashes"), F.col("lines")
    counts = {
        "n_words": F.size(hashes), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(hashes),
        "n_stutters": F.size(F.filter(hashes, lambda h, i: h == F.get(hashes, i - 1))),
        "n_lines": F.size(lines)}
    return split.select("doc_id", "lang", "source", *[c.cast("long").alias(name) for name, c in counts.items()])


def base_failed() -> Column:
    """Whether a measured document fails the fixed rules for length and repetition."""
    return ((F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def _rate(name: str) -> Column:
    part, whole, *_ = RATES[name]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _is_unusual(name: str) -> Column:
    _, whole, allowed, chance = RATES[name]
    slack = allowed + chance / F.sqrt(F.greatest(F.col(whole), F.lit(1)))
    usual = F.col("usual")[name]
    return ~_rate(name).between(usual["low"] - slack, usual["high"] + slack)


def rate_sketches(measured: DataFrame) -> DataFrame:
    """Sketches (lang, source, rate, bucket, n) of all documents that pass the fixed rules."""
    bucket = lambda x: F.when(x > 0, F.ceil(F.log(x) * BUCKETS_PER_E)).cast("int")  # null: zero
    rates = F.explode(F.array(*[F.struct(F.lit(name).alias("rate"), bucket(_rate(name)).alias("bucket"))
                                for name in RATES]))
    return (measured.where(~base_failed()).select("lang", "source", rates.alias("r"))
            .groupBy("lang", "source", "r.rate", "r.bucket").agg(F.count(F.lit(1)).alias("n")))


def usual_ranges(sketches: DataFrame) -> DataFrame:
    """Per language and source, a map from each rate to its lowest and highest usual value."""
    merged = sketches.groupingSets(
        [["lang", "source", "rate", "bucket"], ["lang", "rate", "bucket"], ["rate", "bucket"]],
        "lang", "source", "rate", "bucket").agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    sketch = Window.partitionBy("level", "lang", "source", "rate")
    upto = F.sum("n").over(sketch.orderBy("bucket"))
    value = F.coalesce(F.exp(F.col("bucket") / BUCKETS_PER_E), F.lit(0.0))
    quartile = lambda k: F.min(F.when(4 * F.col("upto") >= k * F.col("total"), value))
    ranges = (merged.withColumns({"upto": upto, "total": F.sum("n").over(sketch)})
              .groupBy("level", "lang", "source", "rate")
              .agg(quartile(1).alias("q1"), quartile(2).alias("q2"), quartile(3).alias("q3"),
                   F.first("total").alias("documents")))
    ranges = ranges.groupBy("level", "lang", "source").agg(
        F.first("documents").alias("documents"),
        F.map_from_entries(F.collect_list(F.struct("rate", F.struct(
            (F.col("q2") - REACH * (F.col("q2") - F.col("q1"))).alias("low"),
            (F.col("q2") + REACH * (F.col("q3") - F.col("q2"))).alias("high"))))).alias("usual"))
    # From its own sketch to that of all documents, the first with enough documents counts.
    wider = F.explode(F.array(
        F.struct("lang", "source"), F.struct("lang", F.lit(None).alias("source")),
        F.struct(F.lit(None).cast("string").alias("lang"), F.lit(None).alias("source"))))
    groups = sketches.select("lang", "source").distinct().select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), wider.alias("at"))
    fits = (F.col("at.lang").eqNullSafe(F.col("lang")) & F.col("at.source").eqNullSafe(F.col("source")))
    return (groups.join(ranges, fits)
            .where((F.col("documents") >= LEAST_DOCUMENTS) | F.col("lang").isNull())
            .groupBy(F.col("of_lang").alias("lang"), F.col("of_source").alias("source"))
            .agg(F.min_by("usual", "level").alias("usual")))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Judge every row of (doc_id, text, lang, source); other columns are ignored.

    Returns the counts of :func:`measure`, ``base_failed``, ``unusual`` (names
    of the rates outside their usual range) and ``kept``. Repeated rows are
    judged, and counted in the sketches, as often as they occur; an empty table
    gives an empty result.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "quality")
    measure(docs).write.parquet(folder)  # the counts are read twice, the texts once
    measured = spark.read.parquet(folder)
    # Each range is repeated for every salt, so that the rows of a large source spread out.
    salts = F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt")
    ranges = usual_ranges(rate_sketches(measured)).select("lang", "source", "usual", salts)
    salt = F.pmod(F.xxhash64("doc_id", "word_chars"), F.lit(_SALTS)).cast("int")
    unusual = F.array_compact(F.array(*[F.when(_is_unusual(name), name) for name in RATES]))
    return (measured.withColumn("salt", salt).join(ranges, ["lang", "source", "salt"], "left")
            .withColumns({"base_failed": base_failed(), "unusual": unusual})
            .withColumn("kept", ~F.col("base_failed") & (F.size("unusual") == 0))
            .drop("salt", "usual"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "unusual")
