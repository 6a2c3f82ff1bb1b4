"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both encode each text; where tokens of both end at one byte, the text is cut into groups, and
every token of one side is linked with every token of the other in its group. Nearly all
groups hold one token of each side with the same bytes. These are found through an array from
ids of the first vocabulary to ids of the second and counted in vectors of that length. Only
the other pairs are shuffled, after each chunk of documents has put its own together.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.bpe import byte_characters
from stratus.llm.text import split_batch, text_bytes
from stratus.operators.components import stored

#: How byte-level vocabularies of this kind split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Readers hold at most one row group at once, and links of long documents are many.
ROW_GROUP_BYTES = 8 << 20

#: B has no piece with a space after another character, so it encodes these parts one by one.
UNITS = re.compile(" +[^ ]*")
#: Encoded parts are remembered up to this length in all.
KNOWN_CHARACTERS = 8 << 20

_FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


class TokenizerPair:
    """A byte-level BPE vocabulary (A) and a piece vocabulary with byte fallback (B)."""

    def __init__(self, byte_level: str, pieces: bytes):
        spec = json.loads(byte_level)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("the first tokenizer isn't a byte-level BPE file")
        byte_of = {c: i for i, c in enumerate(byte_characters())}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        # Ids follow the order of merges, so they serve as ranks.
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        if any(b" " in t.lstrip(b" ") for t in self.b_bytes):
            raise ValueError("the second tokenizer has pieces that go on after a space")
        self.a_size, self.b_size = max(ranks.values()) + 1, len(self.b_bytes)
        self.a_length = np.zeros(self.a_size, np.int64)
        self.a_length[list(ranks.values())] = list(map(len, ranks))
        self.b_length = np.array(list(map(len, self.b_bytes)))
        # A piece is preferred to a lone byte with the same content, as B does.
        b_of = {t: i for i, t in sorted(enumerate(self.b_bytes), key=lambda x: not self.b.is_byte(x[0]))}
        self.twin = np.full(self.a_size, -1)
        self.twin[list(ranks.values())] = [b_of.get(t, -1) for t in ranks]
        self.width = max(self.a_size, self.b_size)
        self.known, self.changed, self.known_characters = {}, set(), 0
        self.decimal = [f"{i}{end}" for end in (",", "|", ";", "") for i in range(self.width)]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of a space and each text, by both; none where B doesn't keep the text's bytes."""
        units = [UNITS.findall(" " + t) if t else [] for t in texts]
        self._learn(set().union(*units))
        none = np.zeros(0, np.uint32)
        a, b = [none] * len(texts), [none] * len(texts)
        for i, text in enumerate(texts):
            if text and self.changed.isdisjoint(units[i]):
                a[i] = np.frombuffer(array("I", self.a.encode_ordinary(" " + text)), np.uint32)
                b[i] = np.frombuffer(b"".join(map(self.known.__getitem__, units[i])), np.uint32)
        return a, b

    def _learn(self, units: set[str]) -> None:
        """Encode the units that B hasn't met yet, and note those whose bytes it changes."""
        if self.known_characters > KNOWN_CHARACTERS:
            self.known, self.changed, self.known_characters = {}, set(), 0
        new = list(units - self.known.keys())
        # B puts a space before what it encodes, but gives nothing for an empty text.
        for unit, ids in zip(new, self.b.encode([u[1:] for u in new], num_threads=1), strict=True):
            ids = ids if unit != " " else [self.b.piece_to_id("▁")]
            self.known[unit] = np.array(ids, np.uint32).tobytes()
            self.known_characters += len(unit)
            if b"".join(map(self.b_bytes.__getitem__, ids)) != unit.encode():
                self.changed.add(unit)


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level: str, pieces: bytes) -> TokenizerPair:
    """One pair per worker process."""
    return TokenizerPair(byte_level, pieces)


def _flat(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All ids end to end, and the document of each."""
    sizes = np.array(list(map(len, ids)), np.int64)
    return np.concatenate(ids).astype(np.int64), np.repeat(np.arange(len(ids)), sizes)


def _products(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (group, a, b) of the links within groups, and how often each occurs."""
    def distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        keys, times = np.unique(group << 32 | ids, return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, times

    group_a, a, times_a = distinct(group_a, a)
    group_b, b, times_b = distinct(group_b, b)
    first = np.searchsorted(group_b, group_a)
    sizes = np.searchsorted(group_b, group_a, side="right") - first
    left = np.repeat(np.arange(len(a)), sizes)
    right = np.arange(len(left)) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
    return group_a[left], a[left], b[right], times_a[left] * times_b[right]


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, at, times)
    return keys, sums


def _packed(owner: np.ndarray, n: int, *columns: np.ndarray) -> list[list[bytes]]:
    """Cut columns, sorted by owner, into the bytes of one 32-bit array per owner."""
    offsets = np.searchsorted(owner, np.arange(n + 1))
    return [[c[x:y].tobytes() for x, y in zip(offsets[:-1], offsets[1:], strict=True)] for c in (c.astype("<i4") for c in columns)]


def _unpacked(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The integers of packed arrays end to end, and where each array begins and ends."""
    data, offsets = text_bytes(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)
    return data.view("<i4"), offsets // 4


def align_chunk(pair: TokenizerPair, texts: list[str]) -> dict:
    """Groups and links of some documents, as columns.

    `same` and `same_times` are the A ids linked with their twin, and how many links each
    has; `pair_at` and `pair_times` are the other links, by place in the first document's
    `pairs`, whose `pair_docs` tells how many documents of the chunk have each.
    """
    n = len(texts)
    ids_a, ids_b = pair.encode(texts)
    (a, doc_a), (b, doc_b) = _flat(ids_a), _flat(ids_b)
    end_a, end_b = np.cumsum(pair.a_length[a]), np.cumsum(pair.b_length[b])
    cuts = np.intersect1d(end_a, end_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
    size_a, size_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
    last_a, last_b = np.cumsum(size_a) - 1, np.cumsum(size_b) - 1
    doc = doc_a[last_a]

    exact = (size_a == 1) & (size_b == 1)
    exact[exact] = pair.twin[a[last_a[exact]]] == b[last_b[exact]]
    loose_a, loose_b = ~exact[group_a], ~exact[group_b]
    group, left, right, times = _products(group_a[loose_a], a[loose_a], group_b[loose_b], b[loose_b])
    twins = pair.twin[left] == right
    same, same_times = _summed(
        np.concatenate((doc_a[~loose_a] << 32 | a[~loose_a], doc[group[twins]] << 32 | left[twins])),
        np.concatenate((np.ones((~loose_a).sum(), np.int64), times[twins])))
    keys, pair_times = _summed(
        doc[group[~twins]] * (pair.a_size * pair.b_size) + left[~twins] * pair.b_size + right[~twins], times[~twins])
    owner, linked = np.divmod(keys, pair.a_size * pair.b_size)
    pairs, pair_at, pair_docs = np.unique(linked, return_inverse=True, return_counts=True)

    same_lists = _packed(same >> 32, n, same & 0xFFFFFFFF, same_times)
    pair_lists = _packed(owner, n, pair_at, pair_times)
    others = [None] * (n - 1)
    return {
        "n_a": np.bincount(doc_a, minlength=n), "n_b": np.bincount(doc_b, minlength=n),
        "n_groups": np.bincount(doc, minlength=n),
        "n_links": np.diff(np.concatenate(([0], np.cumsum(size_a * size_b)))[np.searchsorted(doc, np.arange(n + 1))]),
        "groups_sha256": _digests(pair, n, (a, group_a, size_a, last_a), (b, group_b, size_b, last_b), doc),
        "same": same_lists[0], "same_times": same_lists[1], "pair_at": pair_lists[0], "pair_times": pair_lists[1],
        "pairs": pa.array([pairs, *others], pa.list_(pa.int64())), "pair_docs": pa.array([pair_docs, *others], pa.list_(pa.int32())),
    }


def _digests(pair: TokenizerPair, n: int, side_a: tuple, side_b: tuple, doc: np.ndarray) -> list[str]:
    """SHA-256 of each document's groups as text; an empty string without groups."""
    (a, group_a, size_a, last_a), (b, group_b, size_b, last_b) = side_a, side_b
    end_a, end_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    end_a[last_a], end_b[last_b] = 1, 2
    end_b[last_b[np.append(doc[1:] != doc[:-1], True)] if len(doc) else []] = 3
    items = np.zeros(len(a) + len(b), np.int64)
    items[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]] = end_a * pair.width + a
    items[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = end_b * pair.width + b
    ends = np.concatenate(([0], np.cumsum(size_a + size_b)))[np.searchsorted(doc, np.arange(n + 1))]
    decimal = pair.decimal.__getitem__
    return [
        hashlib.sha256("".join(map(decimal, items[x:y].tolist())).encode()).hexdigest() if y > x else ""
        for x, y in zip(ends[:-1], ends[1:], strict=True)
    ]


def align_documents(docs: DataFrame, byte_level_path: str, pieces_path: str, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Align both tokenizers over all texts, and sum up how usual each document's links are.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose pair is in as
    many documents as any pair of its A id), count_sum (over links, the documents that have
    the pair linked) and groups_sha256. Null and empty texts, and those that B changes, have
    no tokens. Each input row counts as one document, whatever its id.
    """
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        files = a.read(), b.read()
    sizes = tokenizer_pair(*files)
    a_size, b_size = sizes.a_size, sizes.b_size
    id_type = docs.schema[id_column].dataType.simpleString()

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part in split_batch(batch):
                columns = align_chunk(tokenizer_pair(*files), [t or "" for t in part["text"].to_pylist()])
                columns |= {"doc_id": part["doc_id"], "chunk": np.full(part.num_rows, next(chunks))}
                yield pa.RecordBatch.from_pydict(columns)

    schema = (f"{', '.join(f'{c} long' for c in _FIGURES)}, groups_sha256 string, same binary, same_times binary, "
              f"pair_at binary, pair_times binary, pairs array<long>, pair_docs array<int>, doc_id {id_type}, chunk long")
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    aligned = stored(texts.mapInArrow(align, schema), "aligned", **{"parquet.block.size": str(ROW_GROUP_BYTES)})

    seen = aligned.where("pairs is not null").select("chunk", F.explode(F.arrays_zip("pairs", "pair_docs")).alias("p"))
    seen = seen.select("chunk", F.col("p.pairs").alias("pair"), F.col("p.pair_docs").alias("docs"))
    counts = stored(seen.groupBy("pair").agg(F.sum("docs").alias("n")), "pair_counts")
    same = _vector(_same_documents(aligned, a_size), a_size)
    best = np.maximum(same, _vector(counts.groupBy(F.expr(f"pair div {b_size}").alias("id")).agg(F.max("n").alias("n")), a_size))

    half = aligned.select("chunk", "doc_id", *_FIGURES, "groups_sha256", "same", "same_times", "pair_at", "pair_times").mapInArrow(
        lambda batches: (_with_same(b, same, best) for b in batches),
        f"chunk long, doc_id {id_type}, {', '.join(f'{c} long' for c in _FIGURES)}, groups_sha256 string, "
        "pair_at binary, pair_times binary, n_best long, count_sum long")
    found = seen.join(counts, "pair").select("chunk", "pair", "n")

    def add_pairs(documents: pa.Table, linked: pa.Table) -> pa.Table:
        order = np.argsort(pair := linked["pair"].to_numpy())
        n = linked["n"].to_numpy()[order]
        n_best, count_sum = _sums(documents["pair_at"], documents["pair_times"], n, n == best[pair[order] // b_size])
        documents = documents.set_column(documents.column_names.index("n_best"), "n_best", pa.array(documents["n_best"].to_numpy() + n_best))
        documents = documents.append_column("sum", pa.array(documents["count_sum"].to_numpy() + count_sum))
        return documents.select(["doc_id", *_FIGURES, "n_best", "sum", "groups_sha256"]).rename_columns(
            ["doc_id", *_FIGURES, "n_best", "count_sum", "groups_sha256"])

    return half.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        add_pairs, f"doc_id {id_type}, {', '.join(f'{c} long' for c in _FIGURES)}, n_best long, count_sum long, groups_sha256 string")


def _same_documents(aligned: DataFrame, size: int) -> DataFrame:
    """For each A id, the documents that link it with its twin; one vector a task."""
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch["same"])[0], minlength=size)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": ids, "n": total[ids]})

    return aligned.select("same").mapInArrow(add_up, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _vector(rows: DataFrame, size: int) -> np.ndarray:
    """A column over the vocabulary, at most one row per id, as an array."""
    found = rows.toArrow()
    vector = np.zeros(size, np.int64)
    vector[found["id"].to_numpy()] = found["n"].to_numpy()
    return vector


def _sums(at: pa.Array | pa.ChunkedArray, times: pa.Array | pa.ChunkedArray, n: np.ndarray, is_best: np.ndarray) -> tuple:
    """Per document, the links that are the best of their A id, and the sum of all counts."""
    at, offsets = _unpacked(at)
    times = _unpacked(times)[0].astype(np.int64)
    return tuple(np.diff(np.concatenate(([0], np.cumsum(times * v[at])))[offsets]) for v in (is_best, n))


def _with_same(batch: pa.RecordBatch, same: np.ndarray, best: np.ndarray) -> pa.RecordBatch:
    n_best, count_sum = _sums(batch["same"], batch["same_times"], same, same == best)
    kept = ["chunk", "doc_id", *_FIGURES, "groups_sha256", "pair_at", "pair_times"]
    return pa.RecordBatch.from_pydict({c: batch[c] for c in kept} | {"n_best": n_best, "count_sum": count_sum})


def document_alignment(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of the byte-level and the piece tokenizer over all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
