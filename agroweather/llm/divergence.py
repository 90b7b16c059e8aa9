"""How far each source's use of words departs from its language.

Terms are counted per language and source.  The share of a term in a group is
a whole number p (see :func:`share`), and the departure of p from another
share q is floor((p - q)^2 / q).

Nearly all terms of a vocabulary are rare, so few pairs of counts occur, each
for very many terms.  To find the terms that set a source apart, they are
grouped into cells by their counts in the source and in the language.  The
departure is worked out once per cell, cells are ranked by how many terms they
hold, and only the cells that reach the report are turned back into terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

import agroweather
from agroweather.session import new_run_dir, ship_package

PARTS = 1_000_000_000
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# ASCII letters in lower case, bytes of other characters as they are, and
# a space for everything else.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
# Different terms that a task counts before it passes them on.
HELD = 500_000


def term_counts(documents: DataFrame, text_column: str = "text", lang_column: str = "lang",
                source_column: str = "source") -> DataFrame:
    """(lang, source, term, count, documents): occurrences of each term and the
    rows that hold it.  A row with an empty term stands for each group, with
    the number of its documents.

    Terms are runs of letters, where every character beyond ASCII counts as a
    letter and only A to Z become lower case.  Tasks count terms before they
    are shuffled, so a frequent term or source moves few rows."""
    ship_package(documents.sparkSession, agroweather)
    shape = "lang string, source string, term binary, count long, documents long"

    def passed_on(counts: dict, held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            columns = [[lang] * len(terms), [source] * len(terms), list(terms), list(terms.values()),
                       [held[lang, source][t] for t in terms]]
            kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["lang", "source", "term", "count", "documents"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, size = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms, group = text.translate(TERM_BYTES).split(), counts[lang, source]
                before = len(group)
                group[b""] += 0
                group.update(terms)
                held[lang, source].update({b"", *terms})
                size += len(group) - before
                if size > HELD:
                    yield from passed_on(counts, held)
                    counts, held, size = defaultdict(Counter), defaultdict(Counter), 0
        yield from passed_on(counts, held)

    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang_column, source_column, text_column)]
    rows = documents.select(filled[0].alias("lang"), filled[1].alias("source"), filled[2].cast("binary").alias("text"))
    return rows.mapInArrow(count, shape).groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def share(count, total, terms) -> Column:
    """1 + floor(10^9 (count + 1) / (total + terms)): a term's share of all
    occurrences, smoothed by one for every term."""
    count, total, terms = (F.col(c) if isinstance(c, str) else c for c in (count, total, terms))
    above = (count + 1).cast("decimal(19,0)") * F.lit(PARTS)
    return 1 + F.call_function("div", above, F.nullif(total + terms, F.lit(0)).cast("decimal(19,0)"))


def departure(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q)."""
    return F.call_function("div", (p - q) * (p - q), q)


def kept_terms(counts: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The counts of terms that enough documents of their language hold, with
    the term's count in the whole language as ``lang_count``."""
    whole = counts.filter("term <> ''").groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count"), F.sum("documents").alias("held_by"))
    whole = whole.filter(F.col("held_by") >= least_documents).drop("held_by")
    return counts.select("lang", "source", "term", "count").join(whole, ["lang", "term"])


def group_totals(counts: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, source, total, lang_total, terms) of every group that occurs:
    occurrences of kept terms there and in its language, and how many terms
    the language keeps; zeros where there are none."""
    own = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = kept.select("lang", "term", "lang_count").distinct().groupBy("lang").agg(
        F.sum("lang_count").alias("lang_total"), F.count("*").alias("terms"))
    groups = counts.filter("term = ''").select("lang", "source")
    return groups.join(own, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)


def departing_terms(kept: DataFrame, totals: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, item, value, rank): the terms that a source uses more
    than its language does, by departure, then in UTF-8 order, up to ``top``
    for each source."""
    group = ["lang", "source"]
    cells = kept.groupBy(*group, "count", "lang_count").agg(F.count("*").alias("terms_in_cell"))
    cells = cells.join(totals, group).withColumns({
        "p": share("count", "total", "terms"), "q": share("lang_count", "lang_total", "terms")})
    cells = cells.filter("p > q").select(*group, "count", "lang_count", "terms_in_cell",
                                         departure(F.col("p"), F.col("q")).alias("value"))
    # Each value stands for one term at least, so the report ends within the
    # first ``top`` values; Spark drops the rest before the shuffle.
    by_value = Window.partitionBy(*group).orderBy(F.desc("value"))
    values = cells.groupBy(*group, "value").agg(F.sum("terms_in_cell").alias("n"))
    values = values.withColumn("place", F.row_number().over(by_value)).filter(F.col("place") <= top)
    values = values.withColumn("before", F.sum("n").over(by_value) - F.col("n")).filter(F.col("before") < top)
    reported = cells.join(values.select(*group, "value"), [*group, "value"])
    terms = kept.join(reported, [*group, "count", "lang_count"]).select(*group, F.col("term").alias("item"), "value")
    in_order = Window.partitionBy(*group).orderBy(F.desc("value"), "item")
    return terms.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= top)


def source_distances(kept: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, source, item, value, rank): for each source every other source of
    its language, by the departures from it added up over all kept terms.

    Only terms that both sources use are paired, and added up at once: a term
    makes at most one row for each pair of sources in the result.  All other
    terms follow from each source's own cells.  They are counted as if a term
    that one source uses were unknown to the other, and each shared term
    brings the difference to its true departure."""
    zero = F.lit(0).cast("long")
    totals = totals.withColumn("rare", share(zero, "total", "terms"))
    known = kept.join(totals, ["lang", "source"]).select(
        "lang", "term", "source", share("count", "total", "terms").alias("p"), "rare")
    other = known.toDF("lang", "term", "item", "q", "item_rare")
    p, q, rare, item_rare = (F.col(c) for c in ("p", "q", "rare", "item_rare"))
    change = departure(p, q) - departure(p, item_rare) - departure(rare, q) + departure(rare, item_rare)
    pair = ["lang", "source", "item"]
    shared = known.join(other, ["lang", "term"]).filter("source <> item").groupBy(*pair).agg(F.sum(change).alias("value"))

    pairs = totals.select("lang", "source", "rare", "terms").join(
        totals.select("lang", F.col("source").alias("item"), F.col("rare").alias("item_rare")), "lang").filter(
        "source <> item")
    cells = known.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    apart = departure(rare, item_rare)
    by_source = pairs.join(cells, ["lang", "source"]).groupBy(*pair).agg(
        F.sum((departure(p, item_rare) - apart) * F.col("n")).alias("value"))
    by_item = pairs.join(cells.toDF("lang", "item", "q", "n"), ["lang", "item"]).groupBy(*pair).agg(
        F.sum((departure(rare, q) - apart) * F.col("n")).alias("value"))
    unused = pairs.select(*pair, F.coalesce(apart * F.col("terms"), zero).alias("value"))
    summed = shared.unionByName(by_source).unionByName(by_item).unionByName(unused).groupBy(*pair).agg(
        F.sum("value").alias("value"))
    in_order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(in_order))


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS,
                      **columns) -> DataFrame:
    """(lang, source, part, item, value, rank): part ``pair`` compares each
    source with every other source of its language, part ``term`` lists the
    terms that set it apart from the language.

    NULL texts, languages and sources count as empty ones.  Repeated rows
    count each time.  A source whose language keeps no term is at distance 0
    from the others and has no terms; an empty table gives no rows.  The counts
    are stored once under the checkpoint folder, as both parts read them."""
    spark = documents.sparkSession
    folder = new_run_dir(spark, "divergence")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = stored(term_counts(documents, **columns), "counts")
    kept = stored(kept_terms(counts, least_documents), "kept")
    totals = stored(group_totals(counts, kept), "totals")
    shape = ["lang", "source", "part", "item", "value", "rank"]
    pairs = source_distances(kept, totals).withColumn("part", F.lit("pair")).select(shape)
    return pairs.unionByName(departing_terms(kept, totals, top).withColumn("part", F.lit("term")).select(shape))
