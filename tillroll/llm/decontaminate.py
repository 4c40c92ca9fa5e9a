"""Benchmark passages in a training corpus, by a distributed positional inverted index.

The index holds, for the terms that tell passages apart, where each stands in the corpus,
together with the words around it. A passage is looked up from its rarest terms: their
posting lists, shifted by each term's place in the passage, are intersected, and what is
left is compared with the words kept beside the posting. Frequent terms are never listed,
so the index stays small however large the corpus grows. Altered passages are looked up by
short pieces, of which one is always whole, and compared word by word around it.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TERMS = 3  # rarest terms of a passage whose lists are intersected
_PIECE = 3  # words of a passage that are looked up together
_EDITS = 2  # words that may be changed, added or dropped in an altered passage


def words(text: Column) -> Column:
    """Words of a text with A to Z in lower case: digits, letters and all beyond ASCII."""
    lowered = (F.when(F.octet_length(text) == F.length(text), F.lower(text))
               .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def passages(items: DataFrame, length: int = 10) -> tuple[DataFrame, DataFrame]:
    """Distinct passages of ``length`` consecutive item words, and which items hold each.

    A shorter item is one passage; one without words has none.
    """
    split = items.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    cut = split.select("item_id", "w", F.explode(starts).alias("at")).select(
        "item_id", F.slice("w", F.col("at"), length).alias("phrase"))
    cut = cut.withColumn("phrase_id", F.xxhash64("phrase")).distinct()
    return stored(cut.select("phrase_id", "phrase").distinct(), "passages"), cut.select("phrase_id", "phrase", "item_id")


def _rarest(corpus: DataFrame, phrases: DataFrame) -> DataFrame:
    """The rarest terms of each passage whose terms all occur: phrase_id, term, offset, rank, n_terms."""
    terms = phrases.select("phrase_id", "phrase", F.posexplode("phrase").alias("offset", "term"))
    vocabulary = stored(terms.select("term").distinct(), "passage-terms")
    found = corpus.select(F.explode(words(F.col("text"))).alias("term")).join(vocabulary, "term", "left_semi")
    counts = stored(found.groupBy("term").count(), "term-counts")
    by_rarity = Window.partitionBy("phrase_id", "phrase").orderBy("count", "term", "offset")
    whole = Window.partitionBy("phrase_id", "phrase")
    return (terms.join(counts, "term")
            .select("*", F.row_number().over(by_rarity).alias("rank"), F.count("*").over(whole).alias("known"))
            .where((F.col("known") == F.size("phrase")) & (F.col("rank") <= _TERMS))
            .select("phrase_id", "phrase", "term", "offset", "rank",
                    F.least(F.size("phrase"), F.lit(_TERMS)).alias("n_terms")))


def build_index(corpus: DataFrame, probes: DataFrame, length: int = 10) -> DataFrame:
    """Postings of the probes' terms: term, doc_id, place, and the words around the rarest ones."""
    terms = stored(probes.groupBy("term").agg((F.min("rank") == 1).alias("leads")), "index-terms")
    reach = length - 1
    split = corpus.select("doc_id", words(F.col("text")).alias("w"))
    first = F.greatest(F.col("place") - reach, F.lit(0))
    postings = (split.select("doc_id", "w", F.posexplode(F.coalesce("w", F.array().cast("array<string>")))
                             .alias("place", "term"))
                .join(terms, "term")
                .select("term", "doc_id", "place",
                        F.when(F.col("leads"), F.slice("w", first + 1, 2 * reach + 1)).alias("around")))
    return stored(postings, "postings")


def exact_matches(index: DataFrame, probes: DataFrame, length: int = 10) -> DataFrame:
    """Every occurrence of a passage: doc_id, phrase_id, phrase, start, n_words."""
    def shifted(rank: int) -> DataFrame:
        own = probes.where(F.col("rank") == rank).select("phrase_id", "phrase", "term", "offset", "n_terms")
        return index.join(own, "term").withColumn("start", F.col("place") - F.col("offset")).where("start >= 0")

    found = shifted(1).select("doc_id", "phrase_id", "phrase", "start", "place", "around", "n_terms")
    key = ["doc_id", "phrase_id", "start"]
    for rank in range(2, _TERMS + 1):
        later = shifted(rank).select(*key)
        enough = found.where(F.col("n_terms") >= rank).join(later, key, "left_semi")
        found = enough.unionByName(found.where(F.col("n_terms") < rank))
    kept_from = F.greatest(F.col("place") - (length - 1), F.lit(0))
    return (found.where(F.slice("around", F.col("start") - kept_from + 1, F.size("phrase")) == F.col("phrase"))
            .select("doc_id", "phrase_id", "phrase", "start", F.size("phrase").alias("n_words")))


def near_matches(corpus: DataFrame, phrases: DataFrame) -> DataFrame:
    """Documents with a passage in which up to two words were changed, added or dropped: doc_id, phrase_id, phrase.

    A passage is looked up by separate pieces of three words, one more than the changes allowed,
    so that one piece is always whole; then the words before and after it are compared. Passages
    of fewer than nine words allow one change, those of fewer than six none, and are not looked up.
    """
    def piece(w: Column, at: Column) -> Column:
        return F.xxhash64(*[F.get(w, at + i) for i in range(_PIECE)])

    edits = F.least(F.floor(F.size("phrase") / _PIECE) - 1, F.lit(_EDITS)).cast("int")
    pieces = stored(phrases.withColumn("edits", edits).where("edits > 0")
                    .select("*", F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("offset"))
                    .withColumn("offset", F.col("offset") * _PIECE)
                    .withColumn("piece", piece(F.col("phrase"), F.col("offset"))), "passage-pieces")
    known = stored(pieces.select("piece").distinct(), "known-pieces")  # small beside the pieces with their passages
    split = corpus.select("doc_id", words(F.col("text")).alias("w"))
    met = stored(split.select("doc_id", F.posexplode(F.transform("w", lambda _, i: piece(F.col("w"), i))).alias("place", "piece"))
                 .join(known, "piece", "left_semi").join(pieces, "piece"), "pieces-met")
    # Only texts with a piece are split again; their ids are stored, so that the planner knows how few they are.
    holders = stored(met.select("doc_id").distinct(), "piece-holders")
    split = corpus.join(holders, "doc_id", "left_semi").select("doc_id", words(F.col("text")).alias("w"))

    def letters(w: Column) -> Column:  # a letter for each word: its place in the passage, or A
        return F.array_join(F.transform(w, lambda x: F.char(F.lit(65) + F.array_position("phrase", x))), "")

    n = F.size("phrase")
    before, after = F.col("offset"), n - F.col("offset") - _PIECE
    first = F.greatest(F.col("place") - before - _EDITS, F.lit(0))
    around = (met.join(split, "doc_id").select(
        "doc_id", "phrase_id", "phrase", "edits", before.alias("before"), after.alias("after"),
        letters(F.slice("phrase", F.lit(1), before)).alias("left"),
        letters(F.slice("phrase", before + _PIECE + 1, after)).alias("right"),
        letters(F.slice("w", first + 1, F.col("place") - first)).alias("text_left"),
        letters(F.slice("w", F.col("place") + _PIECE + 1, after + _EDITS)).alias("text_right")))
    shifts = range(-_EDITS, _EDITS + 1)
    changed = (F.least(*[F.levenshtein("left", F.right("text_left", F.col("before") + i)) for i in shifts])
               + F.least(*[F.levenshtein("right", F.left("text_right", F.col("after") + i)) for i in shifts]))
    return around.where(changed <= F.col("edits")).select("doc_id", "phrase_id", "phrase").distinct()


def _items(matches: DataFrame, holders: DataFrame) -> DataFrame:
    """The items whose passages each document holds, sorted as strings: doc_id, item_ids."""
    return (matches.select("doc_id", "phrase_id", "phrase").distinct().join(holders, ["phrase_id", "phrase"])
            .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))


def find_near_passages(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """For each document with a benchmark passage, be it slightly altered: doc_id, item_ids."""
    phrases, holders = passages(items.select("item_id", "text"), length)
    return _items(near_matches(docs.select("doc_id", "text"), phrases), holders)


def find_passages(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """For each document with a benchmark passage: doc_id, n_hit, item_ids.

    ``n_hit`` counts the document's words inside any passage, ``item_ids`` are the items whose
    passages occur, sorted as strings. Null and empty texts, and tables without rows, match
    nothing. Items that repeat a text all count; a null item_id is left out of the list.
    """
    corpus = docs.select("doc_id", "text")
    phrases, holders = passages(items.select("item_id", "text"), length)
    probes = stored(_rarest(corpus, phrases), "probes")
    matches = stored(exact_matches(build_index(corpus, probes, length), probes, length), "matches")
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = (matches.select("doc_id", "start", (F.col("start") + F.col("n_words")).alias("end")).distinct()
             .withColumn("reached", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    hit = spans.groupBy("doc_id").agg(
        F.sum(F.greatest(F.col("end") - F.greatest("start", "reached"), F.lit(0))).cast("long").alias("n_hit"))
    return hit.join(_items(matches, holders), "doc_id")


def remove_contaminated(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Documents that hold no benchmark passage, neither exactly nor slightly altered."""
    held = find_passages(docs, items, length).select("doc_id").union(find_near_passages(docs, items, length).select("doc_id"))
    return docs.join(held, "doc_id", "left_anti").select(docs.columns)
