"""Byte-pair encoding and decoding with a public tokenizer file.

`encode_documents` turns whole texts into token ids and back. Distinct words are encoded
once per task: the symbols of all words not seen before lie in one flat array, and every
round merges each word's lowest-rank pair, found by binary search over the sorted keys of
all mergeable pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from stratus.llm.text import map_chunks

KNOWN_WORDS = 400_000
_NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@dataclass
class WordBpe:
    """A lower-casing word-level BPE vocabulary with an end-of-word suffix."""

    tokens: list[str]
    first_symbols: np.ndarray
    last_symbols: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_merged: np.ndarray
    in_training_order: bool
    special: dict[str, int]
    word: regex.Pattern
    special_pattern: regex.Pattern
    ids_of: dict[str, bytes] = field(default_factory=dict, repr=False)
    text_of: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_file(cls, path: str) -> WordBpe:
        """Read a `tokenizers` JSON file; refuses settings that this class doesn't follow."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        normalizers = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if normalizers != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or not split["invert"]:
            raise ValueError(f"{path} isn't a lower-casing word BPE file")
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        characters = byte_characters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [""] * (max(*vocabulary.values(), *special.values()) + 1)
        for token, number in [*vocabulary.items(), *special.items()]:
            tokens[number] = token
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, merged = (
            np.array([vocabulary[f(m)] for m in merges], np.int64)
            for f in (lambda m: m[0], lambda m: m[1], lambda m: m[0] + m[1])
        )
        made_by = np.full(len(tokens), -1)
        made_by[merged] = np.arange(len(merges))
        order = np.argsort(keys := left << 32 | right)
        return cls(
            tokens=tokens,
            first_symbols=np.array([vocabulary[c] for c in characters]),
            last_symbols=np.array([vocabulary[c + suffix] for c in characters]),
            pair_keys=keys[order],
            pair_ranks=np.arange(len(merges))[order],
            pair_merged=merged[order],
            in_training_order=len(np.unique(merged)) == len(merges)
            and bool((np.maximum(made_by[left], made_by[right]) < np.arange(len(merges))).all()),
            special=special,
            word=regex.compile(split["pattern"]["Regex"]),
            special_pattern=regex.compile("(" + "|".join(map(regex.escape, special)) + ")"),
        )

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Token ids of each word, by merging the lowest-rank pairs of all words in rounds."""
        encoded = [w.encode() for w in words]
        lengths = np.array([len(w) for w in encoded], np.int64)
        data = np.frombuffer(b"".join(encoded), np.uint8)
        last = np.cumsum(lengths) - 1
        symbols = self.first_symbols[data]
        symbols[last] = self.last_symbols[data[last]]
        word = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_words = [], []
        while len(symbols):
            ranks, merged = self._pairs(symbols, word)
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            active = np.repeat(lowest != _NO_RANK, sizes)
            done_symbols.append(symbols[~active])
            done_words.append(word[~active])
            hit = active & (ranks == np.repeat(lowest, sizes))
            hit = self._without_overlaps(hit, starts, sizes)
            symbols = np.where(hit, merged, symbols)
            keep = active & ~np.concatenate(([False], hit[:-1]))
            symbols, word = symbols[keep], word[keep]
        flat, owner = np.concatenate(done_symbols), np.concatenate(done_words)
        flat = flat[np.argsort(owner, kind="stable")]
        return np.split(flat, np.cumsum(np.bincount(owner, minlength=len(words)))[:-1])

    def _pairs(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of the pair that begins at each symbol."""
        ranks, merged = np.full(len(symbols), _NO_RANK), np.zeros(len(symbols), np.int64)
        inside = np.flatnonzero(word[1:] == word[:-1])
        keys = symbols[inside] << 32 | symbols[inside + 1]
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = self.pair_keys[at] == keys
        ranks[inside[found]] = self.pair_ranks[at[found]]
        merged[inside[found]] = self.pair_merged[at[found]]
        return ranks, merged

    def _without_overlaps(self, hit: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Keep every other hit of a run of neighbours, from its left; only the leftmost hit
        of a word where a merge could make a pair of lower rank."""
        positions = np.flatnonzero(hit)
        if not len(positions):
            return hit
        if self.in_training_order:
            new = np.concatenate(([True], np.diff(positions) > 1))
            chosen = (positions - positions[new][np.cumsum(new) - 1]) % 2 == 0
        else:
            owner = np.repeat(np.arange(len(starts)), sizes)[positions]
            chosen = np.concatenate(([True], owner[1:] != owner[:-1]))
        out = np.zeros(len(hit), bool)
        out[positions[chosen]] = True
        return out

    def split(self, text: str) -> list[str]:
        """Words and special tokens of a text, in order."""
        words: list[str] = []
        for piece in self.special_pattern.split(text):
            if piece in self.special:
                words.append(piece)
            elif piece:
                # White space only separates words, so its kind doesn't matter. A sigma is
                # lowered letter by letter, whatever follows it.
                words += self.word.findall(unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower())
        return words

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """For each text its ids as little-endian 32-bit integers, and the decoded text."""
        split = [self.split(text) for text in texts]
        if len(self.ids_of) > KNOWN_WORDS:
            self.ids_of.clear()
        if not self.ids_of:
            self.ids_of.update({t: np.uint32(i).tobytes() for t, i in self.special.items()})
            self.text_of = {t: t for t in self.special}
        new = list(set().union(*split) - self.ids_of.keys())
        if new:
            encoded = self.encode_words(new)
            self.ids_of.update(zip(new, [ids.astype("<u4").tobytes() for ids in encoded], strict=True))
            self.text_of.update(zip(new, [self.decode(ids.tolist()) for ids in encoded], strict=True))
        ids_of, text_of = self.ids_of.__getitem__, self.text_of.__getitem__
        return [(b"".join(map(ids_of, words)), " ".join(map(text_of, words))) for words in split]

    def decode(self, ids: list[int]) -> str:
        """Tokens joined by a space, as a vocabulary without a decoder is read."""
        return " ".join([self.tokens[i] for i in ids])


def encode_documents(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode and decode every whole text.

    Returns doc_id, n_tokens, token_ids (array of int) and decoded. A null or empty text
    has no tokens. Ids may be null or repeated: each input row gives one row. The tokenizer
    file is read on the driver and travels with the tasks.
    """
    bpe = WordBpe.from_file(tokenizer_path)

    def run(batch: pa.RecordBatch) -> dict:
        results = bpe.encode([t or "" for t in batch["text"].to_pylist()])
        counts = [len(ids) // 4 for ids, _ in results]
        flat = np.frombuffer(b"".join([ids for ids, _ in results]), np.int32)
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.array(counts, np.int64),
            "token_ids": pa.ListArray.from_arrays(np.cumsum([0, *counts], dtype=np.int32), flat),
            "decoded": [text for _, text in results],
        }

    schema = f"doc_id {docs.schema[id_column].dataType.simpleString()}, n_tokens long, token_ids array<int>, decoded string"
    return map_chunks(docs, {"doc_id": id_column, "text": text_column}, run, schema)


def digest_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and decoded text.

    The digests are taken inside the encoding tasks, so neither ids nor texts move.
    """
    bpe = WordBpe.from_file(tokenizer_path)

    def run(batch: pa.RecordBatch) -> dict:
        results = bpe.encode([t or "" for t in batch["text"].to_pylist()])
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.array([len(ids) // 4 for ids, _ in results], np.int64),
            "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids, _ in results],
            "decoded_sha256": [hashlib.sha256(text.encode()).hexdigest() for _, text in results],
        }

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_chunks(docs, {"doc_id": "doc_id", "text": "text"}, run, schema)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts and digests of the encoded and decoded text of every document."""
    return digest_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path or default_tokenizer())
