"""Passages of bytes that repeat anywhere in a corpus, by prefix-free parsing.

Rolling-hash triggers cut every text into phrases: the trigger of a position is the least
hash among the next few, so equal text is cut alike wherever it stands. All suffixes that
begin in one phrase share one dictionary entry, the phrase with what follows it, and are
told apart only by their offset in it. The parse, which entries occur where, is counted instead of
positions, which makes highly repetitive text cheap: suffixes of an entry that occurs twice tie
with each other to the full depth.

Different entries can still share suffixes. They do so only with entries of the same core, the part
that every suffix of an entry holds, so the dictionary is dealt out by core. Each task builds the suffix
array of its part, and neighbours in it with a common prefix of ``length`` bytes tie. Ties to that depth
are all that removal needs of the corpus order. A core with very many entries, such as a common
phrase in ever new surroundings, would load one task; its suffixes are spread by their hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rolling import FACTOR, RollingHash, mixed
from tillroll.llm.storage import stored

_TRIGGER = 8  # bytes that a trigger's hash covers
_BLOCK = 1 << 20  # bytes of a text parsed at a time
_MOST_ENTRIES = 2048  # entries of a core whose suffixes one task sorts
_ENTRY = "core long, entry long, doc_id long, start int, n int, copies int"


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and the ``width - 1`` after it."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[:n], up[width - 1:width - 1 + n])


def parse(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Entries of a text: hash of the part that all their suffixes share, of the whole entry,
    first start and number of starts."""
    reach = length * 3 // 5
    for begin in range(0, len(text) - length + 1, _BLOCK):
        letters = np.frombuffer(text, np.uint8, min(len(text) - begin, _BLOCK + length - 1), begin)
        rolled = RollingHash(letters)
        n = len(letters) - length + 1
        hashes = rolled.every(_TRIGGER)[:n + reach - 1]
        places = np.arange(len(hashes), dtype=np.uint64)
        trigger = (_least_ahead(hashes >> np.uint64(32) << np.uint64(32) | places, reach)
                   & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
        last = np.concatenate([first[1:], [n]])
        at = trigger[first]
        core = rolled.of(at, at + length - reach + 1)
        entry = mixed(rolled.of(first, last - 1 + length) + ((at - first) << 20 | (last - first)).astype(np.uint64) * FACTOR)
        yield core, entry, first + begin, last - first


def _entries(docs: DataFrame, length: int) -> DataFrame:
    """Dictionary entries of each text, once a text, and as core null the starts that tie within it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list[np.ndarray]] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for core, entry, start, n in parse((text or "").encode(), length):
                    _, once, group, copies = np.unique(entry, return_index=True, return_inverse=True, return_counts=True)
                    rows.append([core[once], entry[once], np.full(len(once), doc), start[once], n[once], copies,
                                 np.zeros(len(once), bool)])
                    if len(tied := np.flatnonzero(copies[group] > 1)):
                        new = np.concatenate([[True], start[tied[1:]] != start[tied[:-1]] + n[tied[:-1]]])
                        total = np.add.reduceat(n[tied], np.flatnonzero(new))
                        zero = np.zeros(len(total), np.uint64)
                        rows.append([zero, zero, np.full(len(total), doc), start[tied][new], total, zero,
                                     np.ones(len(total), bool)])
            if rows:
                core, entry, doc, start, n, copies, tied = map(np.concatenate, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(core.view(np.int64), mask=tied), pa.array(entry.view(np.int64)), pa.array(doc, pa.int64()),
                     *(pa.array(x.astype(np.int32)) for x in (start, n, copies))],
                    names=["core", "entry", "doc_id", "start", "n", "copies"])

    return docs.mapInArrow(run, _ENTRY)


def _tied_suffixes(letters: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes beginning at ``first`` share their first ``length`` bytes with another one.

    The suffixes are sorted by those bytes; in that order, equal ones are neighbours.
    """
    heads = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(letters, length)[first]).view(f"V{length}").ravel()
    order = np.argsort(heads)
    same = heads[order[1:]] == heads[order[:-1]]
    tied = np.zeros(len(first), bool)
    tied[order[1:][same]] = tied[order[:-1][same]] = True
    return tied


def _tied_in_dictionary(docs: DataFrame, open_entries: DataFrame, length: int) -> DataFrame:
    """Runs of starts (doc_id, start, n) in entries not ``sure`` that tie with another entry of the core."""
    wanted = open_entries.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "core", "sure")).alias("entries"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(e["core"], doc, e["start"], e["n"], e["sure"], data[e["start"]:e["start"] + e["n"] - 1 + length])
                    for doc, text, entries in zip(*(c.to_pylist() for c in batch.columns)) for data in (text.encode(),) for e in entries]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             names=["core", "doc_id", "start", "n", "sure", "phrase"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def ties() -> pa.RecordBatch:
            _, doc, start, n, sure, phrases = zip(*held)
            doc, start, n = np.array(doc, np.int64), np.array(start, np.int64), np.array(n, np.int64)
            owner = np.repeat(np.arange(len(n)), n)
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            begins = np.cumsum([0, *map(len, phrases[:-1])])
            tied = _tied_suffixes(np.frombuffer(b"".join(phrases), np.uint8), begins[owner] + offset, length) & ~np.array(sure)[owner]
            owner, offset = owner[tied], offset[tied]
            new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)])[:len(owner)])
            return pa.RecordBatch.from_arrays(
                [pa.array(doc[owner[new]]), pa.array((start[owner] + offset)[new].astype(np.int32)),
                 pa.array(np.diff(np.append(new, len(owner))).astype(np.int32))], names=["doc_id", "start", "n"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(held) >= _MOST_ENTRIES and row[0] != held[-1][0]:
                    yield ties()
                    held.clear()
                held.append(row)
        if held:
            yield ties()

    phrases = docs.join(wanted, "doc_id").select("doc_id", "text", "entries").mapInArrow(
        cut, "core long, doc_id long, start int, n int, sure boolean, phrase binary")
    return phrases.repartition("core").sortWithinPartitions("core").mapInArrow(sort, "doc_id long, start int, n int")


def _suffixes(docs: DataFrame, open_entries: DataFrame, length: int) -> DataFrame:
    """Every suffix of the given entries by its first ``length`` bytes: core, suffix, doc_id, start, sure."""
    wanted = open_entries.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "core", "sure")).alias("entries"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, entries in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                letters = np.frombuffer(text.as_py().encode(), np.uint8)
                first, n, core, sure = (entries.values.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                owner = np.repeat(np.arange(len(first)), n)
                start = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + first[owner]
                suffix = np.zeros(len(start), np.uint64)
                for begin in range(0, len(letters), _BLOCK):
                    inside = (start >= begin) & (start < begin + _BLOCK)
                    if inside.any():
                        rolled = RollingHash(letters[begin:begin + _BLOCK + length])
                        suffix[inside] = rolled.of(start[inside] - begin, start[inside] - begin + length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(core[owner]), pa.array(suffix.view(np.int64)), pa.array(np.full(len(start), doc), pa.int64()),
                     pa.array(start.astype(np.int32)), pa.array(sure[owner])],
                    names=["core", "suffix", "doc_id", "start", "sure"])

    return docs.join(wanted, "doc_id").select("doc_id", "text", "entries").mapInArrow(
        run, "core long, suffix long, doc_id long, start int, sure boolean")


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """Runs of places (doc_id, start, n) where a string of ``length`` bytes begins that begins elsewhere too."""
    entries = stored(_entries(docs, length), "phrase-entries")
    within = entries.where("core is null").select("doc_id", "start", "n")
    entries = entries.where("core is not null")
    shared = entries.groupBy("core").agg(F.sum("copies").alias("places")).where("places > 1").select("core")
    repeated = stored(entries.join(shared, "core"), "shared-entries")
    counted = repeated.groupBy("core", "entry").agg(F.sum("copies").alias("places"), F.min("doc_id").alias("first"))
    counted = stored(counted, "entry-counts")
    whole = repeated.join(counted.where("places > 1"), ["core", "entry"]).select("doc_id", "start", "n")
    several = counted.groupBy("core").count().where("count > 1").select("core", (F.col("count") > _MOST_ENTRIES).alias("many"))
    one_each = stored(repeated.join(counted.join(several, "core"), ["core", "entry"]).where("doc_id = first")
                      .select("doc_id", "start", "n", "core", (F.col("places") > 1).alias("sure"), "many"), "open-entries")
    sorted_ties = _tied_in_dictionary(docs, one_each.where("not many"), length)
    suffixes = stored(_suffixes(docs, one_each.where("many"), length), "open-suffixes")
    tied = suffixes.groupBy("core", "suffix").count().where("count > 1").select("core", "suffix")
    single = suffixes.where("not sure").join(tied, ["core", "suffix"]).select("doc_id", "start", F.lit(1).alias("n"))
    return within.union(whole).union(sorted_ties).union(single)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, the removed byte spans and the kept bytes of each document (doc_id, text).

    Every byte is removed that a string of ``length`` bytes covers which also starts anywhere
    else in the corpus, in the same document too; overlaps count. Strings never cross documents
    and are judged on the texts as given. A null text counts as empty. doc_id must be unique.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    runs = stored(repeated_starts(docs, length), "repeated-starts")
    spans = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, found in zip(batch.column(1), batch.column(2).to_pylist()):
                data, at, parts, gone = text.as_py().encode(), 0, [], []
                for start, end in sorted((r["start"], r["start"] + r["n"] - 1 + length) for r in found or []):
                    if gone and start <= gone[-1]["end"]:
                        gone[-1]["end"] = max(gone[-1]["end"], end)
                    else:
                        gone.append({"start": start, "end": end})
                for span in gone:
                    parts.append(data[at:span["start"]])
                    at = span["end"]
                removed.append(gone)
                kept.append(b"".join([*parts, data[at:]]))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, kind), pa.array(kept, pa.binary())],
                                             names=["doc_id", "removed", "kept"])

    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, removed array<struct<start:int,end:int>>, kept binary")
