"""Removal of repeated passages and near-duplicate groups against brute force."""

from __future__ import annotations

import hashlib
import re

import pytest

from text_cases import documents, none, odd
from stratus.llm import similarity
from stratus.llm.similarity import near_duplicates, remove_near_duplicates
from stratus.llm.substring_dedup import REPEATED_WORDS
from stratus.llm.suffix_dedup import REPEATED_BYTES

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def removed(texts, symbols, window=50):
    """Per document its symbols, and which of them an earlier document's window covers."""
    split, earliest = [symbols((t or "").encode()) for t in texts], {}
    for i, s in enumerate(split):
        for k in range(len(s) - window + 1):
            earliest.setdefault(tuple(s[k : k + window]), i)
    for i, s in enumerate(split):
        gone = [False] * len(s)
        for k in range(len(s) - window + 1):
            if earliest[tuple(s[k : k + window])] < i:
                gone[k : k + window] = [True] * window
        yield s, gone


def test_repeated_bytes_match_brute_force(spark, odd):
    texts = [r["text"] for r in odd.orderBy("doc_id").collect()]
    found = {r["doc_id"]: r for r in REPEATED_BYTES.find(odd).collect()}
    for i, (data, gone) in enumerate(removed(texts, lambda t: t)):
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert (found[i]["n_bytes"], found[i]["n_removed"]) == (len(data), sum(gone))
        assert found[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_repeated_words_match_brute_force(spark, odd):
    texts = [r["text"] for r in odd.orderBy("doc_id").collect()]
    found = {r["doc_id"]: r for r in REPEATED_WORDS.find(odd).collect()}
    for i, (words, gone) in enumerate(removed(texts, WORD.findall)):
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), sum(gone))
        assert found[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_a_window_just_too_short_stays(spark):
    shared = "".join(chr(97 + i * 7 % 26) for i in range(50))
    docs = documents(spark, ["1" + shared + "2", "3" + shared + "4", "5" + shared[:49] + "6"])
    assert [r["n_removed"] for r in REPEATED_BYTES.find(docs).orderBy("doc_id").collect()] == [0, 50, 0]


@pytest.mark.parametrize("block", [8_000_000, 100])
def test_groups_of_near_duplicates(spark, odd, block, monkeypatch):
    """Small blocks make several tasks share a group; the groups stay the same."""
    monkeypatch.setattr(similarity, "BLOCK_SHINGLES", block)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(odd, 3, 90).collect()}
    assert found == {i: {1: 0, 2: 0, 11: 0}.get(i, i) for i in range(12)}


def test_only_the_first_of_a_group_stays(spark, odd):
    kept = remove_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5, 6, 7, 8, 9, 10]


def test_empty_tables(none):
    assert REPEATED_BYTES.find(none).count() == REPEATED_WORDS.find(none).count() == near_duplicates(none).count() == 0
