"""Tokenizer alignment against plain loops over tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from text_cases import TEXTS, documents
from stratus.llm.alignment import document_alignment


def _expected(texts):
    """Per text its figures, with both tokenizers read through their own libraries."""
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(i): i for i in printable}
    byte_of |= {chr(256 + k): i for k, i in enumerate(i for i in range(256) if i not in printable)}

    def bytes_of_b(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    groups = []
    for text in texts:
        whole = b" " + (text or "").encode()
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        parts = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a], [bytes_of_b(i) for i in ids_b]
        found = []
        if text and all(b"".join(p) == whole for p in parts):
            ends = [dict(zip((sum(map(len, p[: k + 1])) for k in range(len(p))), range(len(p)))) for p in parts]
            x = y = 0
            for end in sorted(ends[0].keys() & ends[1].keys()):
                found.append((ids_a[x : ends[0][end] + 1], ids_b[y : ends[1][end] + 1]))
                x, y = ends[0][end] + 1, ends[1][end] + 1
        groups.append(found)
    links = [Counter((i, j) for x, y in g for i in x for j in y) for g in groups]
    docs = Counter(p for found in links for p in found)
    best = defaultdict(int)
    for (i, _), n in docs.items():
        best[i] = max(best[i], n)
    out = []
    for found, linked in zip(groups, links):
        line = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        out.append((sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), linked.total(),
                    sum(n for p, n in linked.items() if docs[p] == best[p[0]]), sum(n * docs[p] for p, n in linked.items()),
                    hashlib.sha256(line.encode()).hexdigest() if found else ""))
    return out


def test_figures_equal_plain_loops(spark, tmp_path):
    # Made-up texts; special tokens, control characters and B's own space mark among them.
    texts = [t if t is None else t[:3_000] for t in TEXTS] + [
        "<|endoftext|> <s> ▁ mark", "<s></s><unk><|endoftext|>", "tab\tand\r\nlines \n\n  indented", "\x00", "aaaaaaaaaaaaaaaaaaaaaa baab",
        "Straßenbahnhaltestelle, l'été où naïveté 你好！ \U0001f469‍\U0001f4bb", "é ﬁ \xa0 x", "  leading and trailing  ",
    ] * 2
    documents(spark, texts).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: tuple(r)[1:] for r in document_alignment(spark, str(tmp_path)).collect()}
    expected = _expected(texts)
    assert len(rows) == len(texts)
    for i, want in enumerate(expected):
        assert rows[i] == want, texts[i]
    assert any(w[2] and w[3] > w[2] for w in expected)


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_alignment(spark, str(tmp_path)).count() == 0
