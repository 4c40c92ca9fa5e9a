"""How the sources of a language differ in the words they use, in exact whole numbers.

Each source prices each common term of its language: its smoothed share of the source's
words, in billionths. The distance of two sources is the sum of their price differences over all terms.

A term's price depends on its count alone, and few counts occur. So each block of terms becomes a 0/1 matrix
with a column for each source and count level. Its product with its own transpose holds
every joint table, that is how many terms have count a in one source and count b in another. Pricing those
tables replaces a comparison of every two sources term by term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

SCALE = 1_000_000_000
SMOOTHING = 5
_HELD_TERMS = 200_000  # distinct terms that a task counts before it hands them on
_BLOCK = 64  # terms in a block
_SOURCES = 64  # sources whose distances to all others one task sums up at a time
_TERMS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
_RESULT = ["lang", "source", "part", "item", "value", "rank"]


def _counted(docs: DataFrame) -> DataFrame:
    """Per lang, source and term: occurrences and documents, in parts; a null term marks the source itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[tuple, Counter] = {}
        documents: dict[tuple, Counter] = {}

        def rows() -> pa.RecordBatch:
            held = [(*group, term.decode(), n, documents[group][term]) for group, found in words.items() for term, n in found.items()]
            held += [(*group, None, 0, 0) for group in words]
            words.clear()
            documents.clear()
            kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in held], k) for i, k in enumerate(kinds)],
                                              names=["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = (text or "").encode().translate(_TERMS).split()
                group = (lang or "", source or "")
                words.setdefault(group, Counter()).update(found)
                documents.setdefault(group, Counter()).update(set(found))
            if sum(map(len, words.values())) > _HELD_TERMS:
                yield rows()
        yield rows()

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")


def _price(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """The smoothed share of a term in billionths, rounded down, plus one; exact for any count."""
    def exact(c: Column | str) -> Column:
        return (F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)")

    share = F.call_function("div", (exact(count) + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)"), exact(total) + exact(terms) * SMOOTHING)
    return share + 1


def _joint_values(counts: np.ndarray, first: int, last: int, price) -> np.ndarray:
    """Price differences, summed over a block of terms, between sources ``first`` to ``last`` and all sources.

    ``counts`` has a row for each term and a column for each source.
    """
    levels, columns = zip(*(np.unique(c, return_inverse=True) for c in counts.T))
    begins = np.cumsum([0, *map(len, levels)])
    terms = np.arange(len(counts))
    indicator = np.zeros((len(counts), begins[-1]), np.float32)  # sums of up to 2**24 ones are exact
    for source, column in enumerate(columns):
        indicator[terms, begins[source] + column] = 1
    prices = np.concatenate([price(source, held) for source, held in enumerate(levels)])
    out = np.zeros((last - first, len(levels)), np.int64)
    for source in range(first, last):
        mine = slice(begins[source], begins[source + 1])
        joint = (indicator[:, mine].T @ indicator).astype(np.int64)
        priced = (joint * np.abs(prices[mine, None] - prices[None, :])).sum(0)
        out[source - first] = np.add.reduceat(priced, begins[:-1])
    return out


def _distances(terms: DataFrame, sources: dict[str, list[tuple[str, int, int]]]) -> DataFrame:
    """Sums of price differences (lang, source, item, value), in parts, from the counts of each term.

    ``sources`` lists each language's sources with their words and the number of terms.
    """
    names = {lang: {s[0]: i for i, s in enumerate(held)} for lang, held in sources.items()}
    shares = F.create_map(*[F.lit(v) for lang, held in sources.items() for v in (lang, -(-len(held) // _SOURCES))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        block: list[dict] = []
        key = None

        def close() -> None:
            lang, share = key
            held = sources[lang]
            counts = np.zeros((len(block), len(held)), np.int64)
            for row, found in enumerate(block):
                for entry in found:
                    counts[row, names[lang][entry["source"]]] = entry["n"]

            def price(source: int, levels: np.ndarray) -> np.ndarray:
                _, words, kept = held[source]
                return np.array([1 + SCALE * (int(c) + SMOOTHING) // (words + SMOOTHING * kept) for c in levels], np.int64)

            first = share * _SOURCES
            found = _joint_values(counts, first, min(first + _SOURCES, len(held)), price)
            sums[key] = sums[key] + found if key in sums else found

        for batch in batches:
            for lang, share, found in zip(*(batch.column(c).to_pylist() for c in ("lang", "share", "counts"))):
                if block and ((lang, share) != key or len(block) == _BLOCK):
                    close()
                    block = []
                key = (lang, share)
                block.append(found)
        if block:
            close()
        for (lang, share), values in sums.items():
            held = [s[0] for s in sources[lang]]
            for row, value in enumerate(values):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(held)), pa.array([held[share * _SOURCES + row]] * len(held)), pa.array(held), pa.array(value)],
                    names=["lang", "source", "item", "value"])

    # Terms of like frequency meet in a block, so that it has few count levels.
    order = ["lang", "share", "total", "term"]
    dealt = terms.withColumn("share", F.explode(F.sequence(F.lit(0), shares[F.col("lang")] - 1)))
    return dealt.repartitionByRange(*order).sortWithinPartitions(*order).select("lang", "share", "counts").mapInArrow(
        run, "lang string, source string, item string, value long")


def _ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = rows.withColumns({"part": F.lit(part), "rank": place})
    return (ranked.where(F.col("rank") <= most) if most else ranked).select(_RESULT)


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """How far each source is from every other one of its language, and which terms it overuses.

    ``docs`` has lang, source and text; nulls count as empty. Terms are runs of letters, A-Z in
    lower case; those in at least ``least_docs`` documents of a language count there. Rows with ``part``
    'pair' hold the distance to each other source as ``value``; those with 'term' hold the ``top_terms`` terms
    whose price exceeds that in the whole language, and by how much. ``rank`` orders them. A source without
    terms is listed too; without any common terms, all distances are 0.

    The list of sources goes to every task. It is bounded by the result, which has a row for
    each pair of them.
    """
    counted = stored(_counted(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
                     "source-terms")
    terms = stored(counted.where("term is not null").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= least_docs).drop("docs"), "common-terms")
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("lang_words"))
    words = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("words"))
    sources = stored(counted.where("term is null").select("lang", "source").join(words, ["lang", "source"], "left").join(kept, "lang", "left")
                     .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("words", "kept", "lang_words")]), "sources")

    listed: dict[str, list] = {}
    for row in sources.orderBy("lang", "source").collect():
        listed.setdefault(row["lang"], []).append((row["source"], row["words"], row["kept"]))
    others = sources.select("lang", F.col("source").alias("item"))
    pairs = sources.select("lang", "source").join(others, "lang").where("source <> item")
    if listed:
        sums = _distances(terms, listed).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        pairs = pairs.join(sums, ["lang", "source", "item"], "left")
    pairs = pairs.withColumn("value", F.coalesce("value", F.lit(0)) if listed else F.lit(0)).withColumn("value", F.col("value").cast("long"))

    used = terms.select("lang", F.col("term").alias("item"), "total", F.inline("counts")).join(sources, ["lang", "source"])
    more = _price("n", "words", "kept") - _price("total", "lang_words", "kept")
    overused = used.select("lang", "source", "item", more.alias("value")).where("value > 0")
    return _ranked(pairs, "pair").unionByName(_ranked(overused, "term", top_terms))
