"""The reports on a documents table against plain Python over the same small rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from stratus.llm import bpe, decontamination, language_id, quality, secrets, similarity, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK = [("b", "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"), ("a", "Short item"),
             ("a", "second text under one id, with quite a few more words than a window has"), ("none", None), ("", "...")]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def texts() -> list[str | None]:
    """Texts made up for the test, with invented credentials, copies and an invented insult."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abdeilmnorstu", k=draw.randint(2, 9))) for _ in range(400)]
    prose = [" ".join(draw.choices(words, k=draw.randint(60, 160))) for _ in range(60)]
    near = [text.replace(text.split()[5], "changed", 1) for text in prose[:6]]
    leaked = [f"{prose[i]} {BENCHMARK[i % 3][1].upper()} {prose[i + 1]}" for i in range(20, 29)]
    keys = ['password = "hunter22" é token: abc', "id AKIA" + "A1" * 8 + " " + "0f" * 12 + "\nAPI_KEY:xyzxyz", "secret=" + "ab" * 20]
    toxic = [" ".join([*draw.choices(words, k=60), "you grumblefitz", *draw.choices(words, k=20)]) for _ in range(45)]
    odd = [None, "", " \n\t ", "one", "short ITEM", "x" * 20_000, "a b c " * 3_000, "same\n\nsame\nsame # <b>", "12 %"]
    return [*prose, *prose[:5], *near, *leaked, *keys, *toxic, *odd]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(3 * i, t, ("aa", None)[i % 7 == 0], "made-up", len(t or "")) for i, t in enumerate(texts())]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(r[0], int("grumblefitz" in (r[1] or ""))) for r in rows if r[0] % 4]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {r[0]: r[1] or "" for r in rows}


def by_id(frame) -> dict:
    rows = frame.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def leak(text: str) -> tuple:
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    words, hit, items = split(text), set(), set()
    for item, content in BENCHMARK:
        own = split(content)
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                items.add(item)
    return len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)


@pytest.mark.parametrize("block", [decontamination.BLOCK_BYTES, 40])
def test_leaks(spark, tables, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    folder, docs = tables
    found = by_id(decontamination.document_leaks(spark, folder))
    assert {i: tuple(r)[1:6] for i, r in found.items()} == {i: leak(t) for i, t in docs.items()}


def test_blocks_of_items_keep_rows_with_repeated_or_missing_ids_apart(spark, monkeypatch):
    rows = [(1, BENCHMARK[0][1]), (1, "short item"), (None, "short item"), (None, "nothing"), (1, "short item")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame(BENCHMARK, "item_id string, text string")
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 40)
    found = decontamination.find_leaks(docs, tests).select("doc_id", "n_words", "items").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [
        (1, 12, ["b"]), (1, 2, ["a"]), (None, 2, ["a"]), (None, 1, []), (1, 2, ["a"])]))
    assert [r["text"] for r in decontamination.remove_leaked(docs, tests).collect()] == ["nothing"]


def test_secrets(spark, tables):
    folder, docs = tables
    rules = {"assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I, 1, 6),
             "access": (r"AKIA[A-Z0-9]+", 0, 0, 20), "hex": (r"[0-9a-f]+", 0, 0, 24)}
    for i, row in by_id(secrets.document_secrets(spark, folder)).items():
        spans = sorted((m.start(), rank, kind, m.end()) for rank, (kind, (pattern, flags, group, least)) in enumerate(rules.items())
                       for m in re.finditer(pattern, docs[i], flags) if len(m[group]) >= least)
        count = Counter(s[2] for s in spans)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(count[k] for k in rules)
        assert row["base_sha256"] == sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans))


def test_many_secrets_in_one_text_take_seconds(spark):
    import time

    # An invented credential, repeated.
    blob = spark.createDataFrame([("b", 'é password = "hunter22" ' * 60_000)], "blob_id string, content string")
    began = time.monotonic()
    spans = secrets.scan_blobs(blob).first()["spans"]
    assert [(s["start"], s["end"]) for s in spans] == [(24 * i + 2, 24 * i + 22) for i in range(60_000)]
    assert time.monotonic() - began < 40


def test_quality_counts(spark, tables):
    folder, docs = tables
    for i, row in by_id(quality.document_quality(spark, folder)).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", docs[i])
        triples = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        count, seen, repeated = Counter(triples), set(), 0
        inside = {p for k, t in enumerate(triples) if count[t] > 1 for p in (k, k + 1, k + 2)}
        for line in docs[i].split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                repeated += line in seen
                seen.add(line)
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        symbols = sum(docs[i].count(c) for c in "#*$%&|<>")
        assert tuple(row)[1:7] == (len(words), sum(map(len, words)), symbols, repeated, len(inside), failed)
        assert not (failed and row["kept"])


def test_components_of_alike_documents(spark, tables):
    folder, docs = tables

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        return {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(t) for i, t in docs.items()}
    lowest = {i: i for i in docs}
    while True:
        before = dict(lowest)
        for a in docs:
            for b in docs:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    lowest[a] = min(lowest[a], lowest[b])
        if lowest == before:
            break
    found = by_id(similarity.document_components(spark, folder))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), lowest[i]) for i in docs}
    assert sum(lowest[i] != i for i in docs) >= 5


def test_languages_and_severity(spark, tables):
    folder, docs = tables
    for i, row in by_id(language_id.document_languages(spark, folder)).items():
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert row["lang_pred"] == ("aa" if any(c.isalpha() for c in docs[i]) else "und") and 0 <= row["score"] <= 1
    assert set(by_id(toxicity.document_severity(spark, folder))) == set(docs)


def test_the_whole_pipeline(spark, tables):
    folder, docs = tables
    kept = by_id(corpus_pipeline.run(spark, folder))
    # The model learns from some thirty toxic texts and need not know all 45.
    assert sum("grumblefitz" in docs[i] for i in kept) <= 2
    assert not any(leak(docs[i])[4] for i in kept)
    assert not any(docs[i] and docs[i] == docs[j] and docs[i].strip() for i in kept for j in kept if i < j)
    assert {3 * i for i in range(6, 19)} <= set(kept)
    assert not any("hunter22" in r["decoded"] or "AKIA" in r["decoded"] for r in kept.values())


def test_token_digests(spark, tables):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(bpe.default_tokenizer())
    folder, docs = tables
    for i, row in by_id(bpe.document_tokens(spark, folder)).items():
        ids = reference.encode(docs[i], add_special_tokens=False).ids
        packed = b"".join(n.to_bytes(4, "little") for n in ids)
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), hashlib.sha256(packed).hexdigest())
        assert row["decoded_sha256"] == sha(reference.decode(ids, skip_special_tokens=False))
