"""Token shards, conversation repair and source divergence against brute force on small rows."""

from __future__ import annotations

import heapq
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm import conversations, divergence, token_store
from tillroll.session import fresh_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = ["The cat's  hat,\tand 1234 DON'T!", None, "", " \n ", "ÉTÉ naïve Straße é ΣΑΣ İ x y\x1cz ²½", "<|endoftext|>a <|endoftext|>",
             "''s 'tis !'s it'll", "日本語 и русский", "word " * 9000, "x" * 3000]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 40), max_size=300))
def test_shard_answers_like_a_list(ids):
    matrix = token_store.WaveletMatrix.of(np.array(ids, np.uint32), 6)
    assert matrix.all().tolist() == ids
    assert [matrix.access(i) for i in range(len(ids))] == ids
    for token in (0, 7, 40, 63, 64):
        places = [i for i, t in enumerate(ids) if t == token]
        assert matrix.select(token).tolist() == places
        assert all(matrix.rank(token, end) == sum(p < end for p in places) for end in range(0, len(ids) + 1, 7))


def test_token_files_hold_what_the_library_encodes(spark, make_docs):
    from tokenizers import Tokenizer

    path = fresh_dir(spark, "tokens-test")
    token_store.write_tokens(make_docs(ODD_TEXTS, extra=["x"] * len(ODD_TEXTS)), TOKENIZER, path, end_token=2, shard_bytes=1000)
    found = {r["doc_id"]: r for r in token_store.read_tokens(spark, path).collect()}
    library, start, count, places = Tokenizer.from_file(TOKENIZER), 0, {}, []
    for i, text in enumerate(ODD_TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(found[i]["token_ids"], "<u4").tolist() == ids, text
        assert found[i]["start"] == start
        places += [(i, start + k) for k, t in enumerate(ids) if t == ids[0]]
        token = library.encode("word").ids[0]
        count |= {i: n} if (n := ids.count(token)) else {}
        start += len(ids)
    assert {tuple(r) for r in token_store.count_token(spark, path, token).collect()} == set(count.items())
    ends = {tuple(r) for r in token_store.find_token(spark, path, 2).collect()}
    assert ends == {(i, r["start"] + len(r["token_ids"]) // 4 - 1) for i, r in found.items()}


def test_no_documents_make_no_tokens(spark, make_docs):
    path = fresh_dir(spark, "tokens-test")
    token_store.write_tokens(make_docs(["a"]).limit(0), TOKENIZER, path, end_token=2)
    assert token_store.read_tokens(spark, path).count() == 0


def _cheapest(turns):
    """The best edits by a search over all of them in order of cost, then letters."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, last = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, letters
        if (i, last) in done:
            continue
        done.add((i, last))
        due = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, letters + "I", i, due))
        if i < len(turns):
            initial, must_go, truncated = turns[i]
            heapq.heappush(queue, (cost + 2, letters + "D", i + 1, last))
            if not must_go:
                heapq.heappush(queue, (cost + 1 + 5 * truncated, letters + "R", i + 1, due))
                if initial == due or (initial == "s" and last == ""):
                    heapq.heappush(queue, (cost + 5 * truncated, letters + "K", i + 1, initial))


def test_edits_are_the_cheapest_and_least():
    chance = random.Random(5)
    for n in [*range(9)] * 60 + [200]:
        turns = [(chance.choice("suuaa x"), chance.random() < .2, chance.random() < .2) for _ in range(n)]
        assert conversations.cheapest_edits(turns) == _cheapest(turns)


def test_conversations_are_repaired(spark):
    # Made-up chats: a repeated turn, a blank one, an open end, missing numbers and nulls.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Hello."),
            (2, 0, "user", "A."), (2, 1, "user", "B."), (3, None, None, None), (4, 0, "assistant", "no end"), (None, 0, "user", "A."), (None, 1, "assistant", "B.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, digest string")
    audited, repaired = conversations.repair_conversations(turns)
    found = {r["conv_id"]: tuple(r)[1:8] for r in audited.collect()}
    assert found == {1: (2, 0, 1, 0, 1, 2, "KKDK"), 2: (0, 0, 0, 0, 1, 1, "KR"), 3: (0, 1, 0, 0, 0, 2, "D"),
                     4: (0, 0, 0, 1, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    texts = sorted(map(tuple, repaired.where("conv_id = 2 or conv_id is null").collect()), key=str)
    assert texts == [(2, 0, "user", "A."), (2, 1, "assistant", "B."), (None, 0, "user", "A."), (None, 1, "assistant", "B.")]
    assert conversations.repair_conversations(turns.limit(0))[1].count() == 0


def _divergence(rows, least_docs, top):
    counts, docs = {}, {}
    for lang, source, text in [[v or "" for v in r] for r in rows]:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(words)
        docs.setdefault(lang, Counter()).update(set(words))
    out = set()
    for lang, sources in counts.items():
        terms = [t for t, n in docs[lang].items() if n >= least_docs]

        def prices(c):
            return {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in terms) + 5 * len(terms)) for t in terms}

        whole = prices(sum(sources.values(), Counter()))
        for source, c in sources.items():
            p = prices(c)
            far = sorted((-sum(abs(p[t] - q[t]) for t in terms), o.encode()) for o, q in ((o, prices(k)) for o, k in sources.items()) if o != source)
            more = sorted((whole[t] - p[t], t.encode()) for t in terms if c[t] and p[t] > whole[t])[:top]
            out |= {(lang, source, part, i.decode(), -v, k) for part, found in (("pair", far), ("term", more)) for k, (v, i) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("least_docs", [2, 1000])
def test_divergence_is_exact(spark, least_docs):
    chance = random.Random(3)
    words = ["Été", "naïve", "a-b", "x1y", "DOG", "dog", *map(chr, range(97, 117))]
    rows = [(chance.choice(["en", "de"]), f"s{int(chance.random() ** 2 * 70)}", " ".join(chance.choices(words, k=chance.randrange(9)))) for _ in range(900)]
    rows += [(None, None, None), ("en", "empty", ""), ("fr", "alone", "dog dog")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n long").repartition(4)
    found = [tuple(r) for r in divergence.source_divergence(docs, least_docs, top_terms=5).collect()]
    assert len(found) == len(set(found)) and set(found) == _divergence(rows, least_docs, 5)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


