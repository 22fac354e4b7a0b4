"""Source divergence audit: which words set a source apart, and how far sources differ.

A term's share in a source is compared with its share in the whole language, or
in another source, by (p - q)^2 / (p + q) in whole billionths. The difference
depends on two counts alone, so terms with equal counts form a cell: each cell
is computed once, cells are ranked by value and by how many terms stand in
higher ones, and only the terms of the cells that reach the report are named.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winprob.session import fresh_dir, table_path

LEAST_DOCUMENTS = 10  # documents of the language that must hold a term
TOP_TERMS = 10
SCALE = 10 ** 9

# Letters a-z and everything beyond ASCII, in UTF-8 bytes with A-Z already lower-cased.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_HELD = 1 << 20  # distinct terms that a task gathers before it passes them on


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of the terms in (lang, source, text) rows, summed per task."""
    counts: dict[tuple, Counter] = defaultdict(Counter)
    holders: dict[tuple, Counter] = defaultdict(Counter)

    def gathered() -> pa.RecordBatch:
        rows = [(*group, term, n, holders[group][term]) for group, found in counts.items() for term, n in found.items()]
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        counts.clear(), holders.clear()
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                               names=["lang", "source", "term", "n", "documents"])

    for batch in batches:
        langs, sources, texts = batch.columns
        for lang, source, text in zip(langs.to_pylist(), sources.to_pylist(), texts):
            terms = _TERM.findall(text.as_buffer().to_pybytes().lower())  # bytes: only A-Z change
            counts[lang, source].update(terms)
            holders[lang, source].update(set(terms))
        if sum(map(len, counts.values())) > _HELD:
            yield gathered()
    yield gathered()


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, lang_n, leads) of the terms that each language keeps.

    ``lang_n`` is the term's count in the whole language; ``leads`` marks one row
    of each term of a language.
    """
    found = (docs.mapInArrow(_count, "lang string, source string, term binary, n long, documents long")
             .groupBy("lang", "source", F.col("term").cast("string").alias("term"))
             .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    of_lang = Window.partitionBy("lang", "term")
    return (found.withColumns({"lang_n": F.sum("n").over(of_lang),
                               "leads": F.col("source") == F.min("source").over(of_lang),
                               "documents": F.sum("documents").over(of_lang)})
            .where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"))


def _share(n: Column, total: Column, vocabulary: Column) -> Column:
    """Smoothed share of a count in billionths, rounded down; exact at any size."""
    exact = (n + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = F.greatest(total + 2 * vocabulary, F.lit(1)).cast("decimal(20,0)")
    return 1 + F.call_function("div", exact, whole)


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_totals(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """Per (lang, source): total count, number of terms, and the language's own figures."""
    sources = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("present"))
    langs = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("leads").alias("vocabulary"))
    return (groups.join(sources, ["lang", "source"], "left").join(langs, "lang", "left")
            .na.fill(0, ["total", "present", "lang_total", "vocabulary"]))


def telling_terms(terms: DataFrame, totals: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """The terms that each source uses more than its language does, largest difference first."""
    p = _share(F.col("n"), F.col("total"), F.col("vocabulary"))
    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary"))
    cells = (terms.groupBy("lang", "source", "n", "lang_n").agg(F.count(F.lit(1)).alias("terms"))
             .join(totals, ["lang", "source"]).withColumns({"p": p, "q": q}).where("p > q")
             .withColumn("value", _difference(F.col("p"), F.col("q"))))
    higher = (Window.partitionBy("lang", "source").orderBy(F.col("value").desc())
              .rangeBetween(Window.unboundedPreceding, -1))  # cells of equal value share a place
    reached = (cells.withColumn("before", F.coalesce(F.sum("terms").over(higher), F.lit(0)))
               .where(F.col("before") < top).select("lang", "source", "n", "lang_n", "value", "before"))
    by_name = Window.partitionBy("lang", "source", "value").orderBy("term")
    return (terms.join(reached, ["lang", "source", "n", "lang_n"])
            .withColumn("place", F.row_number().over(by_name)).where(F.col("place") <= top)
            .withColumn("rank", (F.col("before") + F.col("place")).cast("int")).where(F.col("rank") <= top)
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


def source_distances(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """How far each source is from every other source of its language, farthest first.

    The sum over all terms is taken as if no term stood in both sources, from
    each source's counts alone, and then put right for the terms that do.
    """
    side = lambda name: totals.select("lang", *[F.col(c).alias(f"{c}_{name}") for c in ("source", "total", "present")],
                                      *(["vocabulary"] if name == "a" else []))
    pairs = side("a").join(side("b"), "lang").where("source_a < source_b")
    share = lambda n, name: _share(n, F.col(f"total_{name}"), F.col("vocabulary"))
    a, b = F.col("n_a"), F.col("n_b")
    none_a, none_b = share(F.lit(0), "a"), share(F.lit(0), "b")
    keys = ["lang", "source_a", "source_b"]

    absent = pairs.select(*keys, ((F.col("vocabulary") - F.col("present_a") - F.col("present_b"))
                                  * _difference(none_a, none_b)).alias("value"))
    cells = terms.groupBy("lang", "source", "n").agg(F.count(F.lit(1)).alias("terms"))
    alone = [pairs.join(cells.select("lang", F.col("source").alias(f"source_{name}"), F.col("n").alias(f"n_{name}"), "terms"),
                        ["lang", f"source_{name}"])
             .select(*keys, (F.col("terms") * _difference(*shares)).alias("value"))
             for name, shares in (("a", (share(a, "a"), none_b)), ("b", (none_a, share(b, "b"))))]
    held = lambda name: terms.select("lang", "term", F.col("source").alias(f"source_{name}"), F.col("n").alias(f"n_{name}"))
    both = (held("a").join(held("b"), ["lang", "term"]).where("source_a < source_b")
            .groupBy(*keys, "n_a", "n_b").agg(F.count(F.lit(1)).alias("terms")).join(pairs, keys)
            .select(*keys, (F.col("terms") * (
                _difference(share(a, "a"), share(b, "b")) - _difference(share(a, "a"), none_b)
                - _difference(none_a, share(b, "b")) + _difference(none_a, none_b))).alias("value")))
    summed = (absent.unionByName(alone[0]).unionByName(alone[1]).unionByName(both)
              .groupBy(*keys).agg(F.sum("value").alias("value")))
    ways = F.explode(F.array(F.struct(F.col("source_a").alias("source"), F.col("source_b").alias("item")),
                             F.struct(F.col("source_b").alias("source"), F.col("source_a").alias("item"))))
    farthest = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return (summed.select("lang", ways.alias("way"), "value").select("lang", "way.source", "way.item", "value")
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value",
                    F.row_number().over(farthest).alias("rank")))


def audit_sources(docs: DataFrame) -> DataFrame:
    """Distances between sources (part ``pair``) and telling terms (part ``term``).

    Takes (text, lang, source) and ignores other columns. Nulls count as ''. A
    repeated row is a document of its own. Sources without any kept term still
    have distances; an empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "source-terms")
    count_terms(docs).write.parquet(folder)  # read several times below
    terms = spark.read.parquet(folder)
    totals = source_totals(docs.select("lang", "source").distinct(), terms)
    return source_distances(terms, totals).unionByName(telling_terms(terms, totals))


def audited_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence audit of all documents by language and source."""
    return audit_sources(spark.read.parquet(table_path(data_dir, "documents")))
