"""Token counts and encodings against the tokenizers library itself."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import bpe, token_counts
from tillroll.llm.token_counts import TokenCounter

TEXTS = [None, "", " ", "a", "It's we'll  x\n\n y", "<|endoftext|>a<|endoftext|><|endoft", "x" * 3000, "ab " * 700,
         "日本語のテキスト。²³½ ١٢", "\x1c\x1d a\x85b", "👩‍👩‍👧 hi", "_a_ 12ab!?", "a", "ça été\t\tdéjà"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(path):
    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


@pytest.mark.parametrize("chunk,overlap", [(40, 9), (64, 64), (1 << 15, 256)])
def test_chunks_never_change_a_count(path, expected, chunk, overlap):
    counter = TokenCounter(path, chunk, overlap)
    assert list(counter.count([t or "" for t in TEXTS])) == [len(ids) for ids in expected]


def test_counts_and_encodings_match_the_library(make_docs, path, expected):
    docs = make_docs(TEXTS, n_tokens="clash", _counted="clash")
    counted = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path).collect()}
    assert counted == {i: len(ids) for i, ids in enumerate(expected)}
    both = bpe.encode_and_decode(docs, path)
    assert sorted(both.collect()) == sorted(bpe.decode(bpe.encode(docs, path), path).collect())
    for r in both.collect():
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == expected[r["doc_id"]]
        assert r["decoded"] == (TEXTS[r["doc_id"]] or "")
    assert bpe.encode(docs.limit(0), path).count() == 0
