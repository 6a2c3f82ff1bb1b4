"""Removal of repeated word passages with a compressed FM-index for each shard.

The index of a shard holds the Burrows-Wheeler transform of its contexts as a wavelet
matrix of packed bits. Backward search runs for all windows at once, one word a step; a
window that only its own context can still match is dropped from the search.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratus.llm.decontamination import suffix_array
from stratus.llm.repeats import Contexts, Repeats, removed_mask
from stratus.llm.text import per_document, range_hashes, split_words, text_bytes

LEAST_WORDS = 50
ANCHOR_WORDS = 10


@dataclass
class FmIndex:
    """Counts of smaller symbols, and for each bit of a symbol packed bits with block counts."""

    smaller: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, int]]

    @classmethod
    def build(cls, transform: np.ndarray) -> FmIndex:
        symbols = int(transform.max()) + 1
        smaller = np.concatenate(([0], np.cumsum(np.bincount(transform, minlength=symbols))))
        levels = []
        for bit in reversed(range(max(1, symbols.bit_length()))):
            ones = (transform >> bit & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, bool)
            padded[: len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]))
            levels.append((packed, before, int((~ones).sum())))
            transform = np.concatenate((transform[~ones], transform[ones]))
        return cls(smaller, levels)

    def extend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where the suffixes before `place` that `symbol` precedes end, once it is put in front."""
        start = np.zeros(len(place), np.int64)
        for depth, (packed, before, zeros) in enumerate(self.levels):
            one = (symbol >> (len(self.levels) - 1 - depth) & 1).astype(bool)
            place, start = (
                np.where(one, zeros + ones, at - ones)
                for at in (place, start)
                for ones in [before[at >> 6] + np.bitwise_count(packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))]
            )
        return self.smaller[symbol] + place - start


def lowest_by_search(contexts: Contexts, window: int) -> np.ndarray:
    """The smallest document that has each window, windows in order of contexts and place."""
    sizes, count = np.diff(contexts.offsets), len(contexts.lead)
    owner = np.repeat(np.arange(count), sizes)
    _, numbers = np.unique(contexts.symbols, return_inverse=True)
    # Every context ends with a 0 that no window holds.
    place = np.arange(len(owner)) + owner
    text = np.zeros(len(owner) + count, np.int64)
    text[place] = numbers + 1
    suffixes = suffix_array(text, np.arange(len(text)), int(sizes.max()) + 1)
    index = FmIndex.build(text[suffixes - 1])
    document = np.repeat(contexts.document, sizes + 1)

    counts = sizes - window + 1
    home = np.repeat(np.arange(count), counts)
    start = np.arange(len(home)) - np.repeat(np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + contexts.offsets[home] + home
    lowest = contexts.document[home].copy()
    active = np.arange(len(home))
    low, high = np.zeros(len(home), np.int64), np.full(len(home), len(text))
    for back in range(window - 1, -1, -1):
        symbol = text[start[active] + back]
        low, high = index.extend(symbol, low), index.extend(symbol, high)
        shared = high - low > 1
        active, low, high = active[shared], low[shared], high[shared]
    if len(active):
        by_suffix = np.append(document[suffixes], np.iinfo(np.int64).max)
        lowest[active] = np.minimum.reduceat(by_suffix, np.stack((low, high), axis=1).ravel())[::2]
    return lowest


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, unchanged, and each text's offset into them."""
    data, offsets = text_bytes(column)
    words = split_words(data, offsets)
    return range_hashes(data, words.start, words.end), words.offsets


def word_digest(column: pa.Array, ranges: list[list[dict]]) -> dict:
    """Word counts, and the SHA-256 of the words that stay, joined by spaces."""
    data, offsets = text_bytes(column)
    words = split_words(data, offsets)
    removed = removed_mask(ranges, words.offsets)
    # The words that stay, each with the byte after it, which becomes a space.
    spaced = data.copy()
    spaced[words.end[words.end < offsets[words.document + 1]]] = 32
    digests = []
    for a, b, low, high in zip(words.offsets[:-1], words.offsets[1:], offsets[:-1], offsets[1:], strict=True):
        start, end = words.start[a:b][~removed[a:b]] - low, words.end[a:b][~removed[a:b]] - low
        change = np.zeros(high - low + 2, np.int8)
        change[start] += 1
        change[end + 1] -= 1
        own = np.append(spaced[low:high], np.uint8(32))
        digests.append(hashlib.sha256(own[np.cumsum(change[:-1], dtype=np.int8) > 0][:-1].tobytes()).hexdigest())
    return {"n_words": np.diff(words.offsets), "n_removed": per_document(removed, words.offsets), "kept_sha256": digests}


REPEATED_WORDS = Repeats(
    window=LEAST_WORDS,
    anchor=ANCHOR_WORDS,
    symbols=word_hashes,
    lowest=lowest_by_search,
    digest=word_digest,
    columns="n_words long, n_removed long, kept_sha256 string",
)


def document_repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without 50-word passages that earlier documents have."""
    return REPEATED_WORDS.find(spark.read.parquet(f"{sf_dir}/documents.parquet"))
