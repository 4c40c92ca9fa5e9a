"""Masking, identity, declared-rule and feed-quality jobs against SQL or brute force."""

from __future__ import annotations

import unicodedata

import pytest

from tests.conftest import assert_same_rows
from tillroll import jobs
from tillroll.operators import identity


def _brute_force_groups(rows):
    """Union-find over customers sharing a normalised contact (brute force for the test)."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for cid, email, phone in rows:
        parent.setdefault(cid, cid)
        keys = []
        if email is not None:
            e = unicodedata.normalize("NFC", email.strip(" ")).lower()
            if e and "@" in e:
                keys.append("e:" + e)
        if phone is not None:
            d = "".join(ch for ch in phone if unicodedata.category(ch) == "Nd")
            if len(d) >= 7:
                keys.append("p:" + d)
        for k in keys:
            if k in owners:
                a, b = find(cid), find(owners[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[k] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    out = []
    for members in groups.values():
        if len(members) >= 2:
            out += [(m, min(members), len(members)) for m in members]
    return out


def test_identity_groups_match_union_find(spark, sf001):
    got = jobs.customer_identity_groups(spark, sf001)
    rows = (spark.read.parquet(f"{sf001}/customers.parquet")
            .select("customer_id", "email", "phone_number").distinct().collect())
    assert_same_rows([tuple(r) for r in got.collect()], _brute_force_groups(rows))
