"""Secrets in texts: known formats, and random strings that a tokenizer can't shorten.

Words compress well under a tokenizer's vocabulary; random keys don't. A string without
spaces that needs a token for every two characters or so is taken for a secret unless it
is a known digest or identifier.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_DENSE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})",
                     re.IGNORECASE)
_IDENTIFIER = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9_-]+", re.IGNORECASE)
_MIXED = re.compile(r"[a-z][A-Z]")
# The split pattern that belongs to the public byte-level rank files.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def _encoding(ranks: str):
    import tiktoken

    with open(ranks, "rb") as f:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=table, special_tokens={})


def _looks_random(text: str, encoding, chars_per_token: float) -> bool:
    if _DIGEST.fullmatch(text) or _IDENTIFIER.fullmatch(text):
        return False
    # Without digits only mixed case tells a key from a long word of a language that the vocabulary splits finely.
    if not any(c.isalpha() for c in text) or not (any(c.isdigit() for c in text) or _MIXED.search(text)):
        return False
    return len(text) < chars_per_token * len(encoding.encode_ordinary(text))


def find(text: str, encoding, chars_per_token: float) -> list[tuple[int, int, int, int]]:
    """(start, kind's place in KINDS, end, start of the secret itself) in order of place."""
    out = [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    out += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)]
    out += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    out.sort()
    at = reached = 0  # known spans that start before the string's end, and the furthest end among them
    random = []
    for m in _DENSE.finditer(text):
        while at < len(out) and out[at][0] < m.end():
            reached = max(reached, out[at][2])
            at += 1
        if reached <= m.start() and _looks_random(m.group(), encoding, chars_per_token):
            random.append((m.start(), 3, m.end(), m.start()))
    return sorted(out + random)


def _redacted(text: str | None, found: list[tuple[int, int, int, int]], mask: str) -> str | None:
    out, at = [], 0
    for begin, end in sorted((secret, end) for _, _, end, secret in found):
        if begin >= at:
            out += [text[at:begin], mask]
        at = max(at, end)
    return "".join([*out, text[at:]]) if found else text


def _scan(docs: DataFrame, ranks: str, text: str, name: str, kind: str, make, chars_per_token: float) -> DataFrame:
    hidden = "_scanned"
    while hidden in docs.columns:
        hidden += "_"
    wide = docs.select("*", F.lit(None).cast(kind).alias(hidden))
    place = docs.columns.index(text)
    arrow = pa.string() if kind == "string" else pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            made = [make(t, find(t or "", encoding, chars_per_token)) for t in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(made, arrow)], names=batch.schema.names)

    return wide.mapInArrow(run, wide.schema).drop(name).withColumnRenamed(hidden, name)


def find_secrets(docs: DataFrame, ranks: str, text: str = "text", name: str = "secrets",
                 chars_per_token: float = 2.0) -> DataFrame:
    """Add the spans of secrets in each whole text, by start, then kind.

    Offsets count characters, ends are exclusive. ``ranks`` is a tiktoken rank file, readable
    on every executor. Strings of one kind never overlap; kind ``random`` holds only strings
    that no other kind touches. Null and empty texts have none.
    """
    def spans(_, found):
        return [{"kind": KINDS[k], "start": s, "end": e} for s, k, e, _ in found]

    return _scan(docs, ranks, text, name, SPANS, spans, chars_per_token)


def redact_secrets(docs: DataFrame, ranks: str, text: str = "text", mask: str = "[secret]",
                   chars_per_token: float = 2.0) -> DataFrame:
    """Put ``mask`` in place of every secret; names such as ``password =`` stay, null stays null."""
    columns = docs.columns
    return _scan(docs, ranks, text, text, "string", lambda t, found: _redacted(t, found, mask),
                 chars_per_token).select(*[F.col(f"`{c}`") for c in columns])


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
