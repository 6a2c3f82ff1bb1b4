"""Fingerprints against shingle sets built in Python."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from text_cases import documents, none, odd
from stratus.llm.fingerprints import (
    compare_with_edits, containment, document_fingerprints, likeness, merged, with_fingerprint)


def _words(text):
    return [w for w in re.split(r"[ \t\n\x0b\f\r]+", text) if w]


def _shingles(text):
    words = _words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def _jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_edited_texts_and_estimates(spark, tmp_path):
    rng = random.Random(3)
    # Made-up texts of very different lengths, in shuffled order of ids.
    texts = {i * 7: " ".join(rng.choices("abcdefghijklmnop", k=rng.choice([0, 3, 5, 20, 60, 900]))) for i in range(60)}
    texts[7], texts[14], texts[21] = None, "é\U0001f600 " * 40, texts[28]
    rows = list(texts.items())
    rng.shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    ids = sorted(texts)
    errors = []
    for here, following in zip(ids, ids[1:] + ids[:1]):
        text, after, row = texts[here] or "", texts[following] or "", found[here]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for estimate, other in ((row["near_edited"], edited), (row["near_next"], after)):
            truth = _jaccard(_shingles(text), _shingles(other))
            if max(len(_shingles(text)), len(_shingles(other))) <= 31:
                assert estimate == truth
            errors.append(abs(estimate - truth))
    assert max(errors) < 0.3 and sum(errors) / len(errors) < 0.05
    assert found[21]["fingerprint"] == found[28]["fingerprint"] and found[7]["fingerprint"] == ""


def test_a_part_is_found_in_a_long_text_and_unions_merge(spark):
    rng = random.Random(5)
    long = [str(rng.random()) for _ in range(20_000)]
    rows = [(" ".join(long[4_000:6_000]), " ".join(long))]
    frame = spark.createDataFrame(rows, "part string, whole string")
    prints = with_fingerprint(with_fingerprint(frame, "part", "a"), "whole", "b")
    row = prints.select(containment(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("b")),
                        merged(F.col("a"), F.col("b")) == F.col("b")).first()
    assert row[0] == 1.0 and 0.07 < row[1] < 0.13 and row[2]


def test_odd_rows(spark, odd, none):
    assert compare_with_edits(none).count() == 0
    repeated = odd.unionByName(odd).unionByName(odd.selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars", "key", "node", "places"))
    rows = compare_with_edits(repeated).collect()
    assert len(rows) == 3 * odd.count()
    assert len({tuple(r) for r in rows if r["doc_id"] is not None}) == odd.count()
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in rows)
