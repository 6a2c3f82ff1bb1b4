"""Benchmark decontamination with suffix arrays over the training texts.

Each task turns its documents into shards, chunks of a few megabytes, and sorts the
suffixes of a shard's words. Every suffix of every benchmark item is then located in the
shard by binary search, which yields its verbatim matches with their places. Benchmark
items travel to the documents in blocks of bounded size, so no text is ever shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.text import (
    ALPHANUMERIC,
    ASCII_LOWER,
    covered,
    map_chunks,
    per_document,
    range_hashes,
    runs,
    split_batch,
    split_words,
    text_bytes,
    windows,
)
from stratus.operators.components import stored

WINDOW_WORDS = 10
BLOCK_BYTES = 64 << 20
MATCH = "struct<item_id: string, item_word: long, doc_word: long, n_words: long>"


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and each text's offset into them."""
    data, offsets = text_bytes(column)
    data = ASCII_LOWER[data]
    words = split_words(data, offsets, ALPHANUMERIC)
    return range_hashes(data, words.start, words.end), words.offsets


@dataclass
class TestItems:
    """Benchmark items as numbered words, with the windows that count as a leak."""

    ids: list[str]
    vocabulary: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def build(cls, ids: list[str], texts: list[str | None], window: int) -> TestItems:
        hashes, offsets = hashed_words(pa.array(texts, pa.string()))
        vocabulary, words = np.unique(hashes, return_inverse=True)
        lengths = np.diff(offsets)
        short = np.flatnonzero((lengths > 0) & (lengths < window))
        starts = np.concatenate((windows(offsets, window), offsets[short]))
        sizes = np.concatenate((np.full(len(starts) - len(short), window), lengths[short]))
        items = np.searchsorted(offsets, starts, side="right") - 1
        return cls(ids, vocabulary, words + 1, starts, sizes, items, offsets)

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of document words; 0 for words that no item has."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def suffix_array(words: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """`positions` in the order of the first `depth` words that follow each, by doubling.

    The words that follow the last position of a run must be 0, which sorts first.
    """
    rank = np.zeros(len(words) + depth + 1, np.int64)
    rank[: len(words)] = words
    order, known = np.argsort(rank[positions], kind="stable"), 1
    while known < depth:
        keys = rank[positions] * (len(words) + int(words.max(initial=0)) + 2) + rank[positions + known]
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank[:] = 0
        rank[positions[order]] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
        known *= 2
    return positions[order]


def _bound(words: np.ndarray, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, target: np.ndarray):
    """First suffix in [low, high) whose word at `depth` is at least `target`."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        less = words[suffixes[np.minimum(middle, len(suffixes) - 1)] + depth] < target
        low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def find_windows(tests: TestItems, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a test window in a shard: the window's index and the first word."""
    empty = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(tests.starts) or not len(hashes):
        return empty
    # A break after each document keeps matches inside it.
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    deepest = int(tests.sizes.max())
    words = np.zeros(len(hashes) + len(offsets) + deepest, np.int64)
    place = np.arange(len(hashes)) + document
    words[place] = tests.numbered(hashes)
    # Only a run of test words that is as long as a window can hold one.
    start, end = runs(words > 0, np.array([0, len(words)]))
    long_enough = end - start >= tests.sizes.min()
    start, end = start[long_enough], end[long_enough]
    if not len(start):
        return empty
    inside = np.repeat(start - np.concatenate(([0], np.cumsum(end - start)[:-1])), end - start)
    suffixes = suffix_array(words, inside + np.arange(len(inside)), deepest)
    low = np.zeros(len(tests.starts), np.int64)
    high = np.full(len(tests.starts), len(suffixes))
    for depth in range(deepest):
        active = np.flatnonzero((low < high) & (depth < tests.sizes))
        target = tests.words[tests.starts[active] + depth]
        first = _bound(words, suffixes, low[active], high[active], depth, target)
        high[active] = _bound(words, suffixes, first, high[active], depth, target + 1)
        low[active] = first
    count = high - low
    index = np.repeat(np.arange(len(count)), count)
    found = suffixes[np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(len(index))]
    return index, found - document[np.searchsorted(place, found)]


def _matches(tests: TestItems, index: np.ndarray, found: np.ndarray) -> dict[str, np.ndarray]:
    """Join windows that follow each other in item and document into longest matches."""
    order = np.lexsort((found, found - tests.starts[index], tests.items[index]))
    index, found = index[order], found[order]
    item, diagonal = tests.items[index], found - tests.starts[index]
    new = np.ones(len(found), bool)
    new[1:] = (item[1:] != item[:-1]) | (diagonal[1:] != diagonal[:-1]) | (found[1:] != found[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(found)) - 1 if len(first) else first
    return {
        "item": item[first],
        "item_word": tests.starts[index[first]] - tests.offsets[item[first]],
        "doc_word": found[first],
        "n_words": found[last] - found[first] + tests.sizes[index[first]],
    }


def _block_count(tests: DataFrame) -> int:
    """In how many blocks of about BLOCK_BYTES of text the test items are searched."""
    return 1 + (tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES


def _block(tests: DataFrame, number: int, count: int, window: int) -> TestItems:
    """One of `count` blocks of the test items; an item lies in one block whole."""
    rows = tests.select(F.col("item_id").cast("string").alias("item_id"), "text")
    if count > 1:
        rows = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number)
    table = rows.toArrow()
    return TestItems.build(table["item_id"].to_pylist(), table["text"].to_pylist(), window)


def find_leaks(docs: DataFrame, tests: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Report the benchmark text in every document.

    `docs` has doc_id and text, `tests` has item_id and text. A leak is a run of `window`
    consecutive words of an item, or all words of a shorter item. Returns one row per
    document: doc_id, n_words, hit_words (positions of words in leaks, ascending), items
    (ids of leaked items, sorted) and matches (longest verbatim matches with their places).
    Null or empty texts and items have no words and match nothing; an item without an id
    counts under the empty id. Only one block of items is held at a time.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, hit_words array<long>, items array<string>, matches array<{MATCH}>"
    count, columns = _block_count(tests), {"doc_id": "doc_id", "text": "text"}
    if count == 1:
        return map_chunks(docs, columns, _reporter(_block(tests, 0, 1, window)), schema)
    # Reports meet by row, as ids may repeat or be null; rows are numbered once and stored.
    rows = stored(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "leak-rows")
    merged = None
    for number in range(count):
        report = map_chunks(rows, columns | {"row": "row"}, _reporter(_block(tests, number, count, window)), f"row long, {schema}")
        report = stored(report, "leaks")
        merged = report if merged is None else merged.unionByName(report)
    together = {c: F.flatten(F.collect_list(c)) for c in ("hit_words", "items", "matches")}
    return merged.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(together["hit_words"])).alias("hit_words"),
        F.array_sort(F.array_distinct(together["items"])).alias("items"),
        together["matches"].alias("matches"),
    ).drop("row")


def _reporter(tests: TestItems):
    names = np.array([i or "" for i in tests.ids], object)

    def run(batch: pa.RecordBatch) -> dict:
        hashes, offsets = hashed_words(batch["text"])
        index, found = find_windows(tests, hashes, offsets)
        hit = np.flatnonzero(covered(found, tests.sizes[index], len(hashes)))
        matches = _matches(tests, index, found)
        owner = np.searchsorted(offsets, matches["doc_word"], side="right") - 1
        order = np.argsort(owner, kind="stable")
        bounds = np.searchsorted(owner[order], np.arange(batch.num_rows + 1))
        ids, rows = names[matches["item"]][order], []
        for i in np.flatnonzero(np.diff(bounds)):
            rows.append((i, sorted(set(ids[bounds[i] : bounds[i + 1]]))))
        items: list[list[str]] = [[] for _ in range(batch.num_rows)]
        for i, found_ids in rows:
            items[i] = found_ids
        hit_owner = np.searchsorted(offsets, hit, side="right") - 1
        hit_bounds = np.searchsorted(hit_owner, np.arange(batch.num_rows + 1)).astype(np.int32)
        places = pa.StructArray.from_arrays(
            [
                pa.array(ids, pa.string()),
                pa.array(matches["item_word"][order]),
                pa.array((matches["doc_word"] - offsets[owner])[order]),
                pa.array(matches["n_words"][order]),
            ],
            ["item_id", "item_word", "doc_word", "n_words"],
        )
        return {
            **{name: batch[name] for name in batch.schema.names if name != "text"},
            "n_words": np.diff(offsets),
            "hit_words": pa.ListArray.from_arrays(hit_bounds, pa.array(hit - offsets[hit_owner])),
            "items": pa.array(items, pa.list_(pa.string())),
            "matches": pa.ListArray.from_arrays(bounds.astype(np.int32), places),
        }

    return run


def remove_leaked(docs: DataFrame, tests: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Keep the rows of `docs`, all columns included, whose text holds no leak."""
    count = _block_count(tests)
    for number in range(count):
        docs = docs.mapInArrow(_filter(_block(tests, number, count, window)), docs.schema)
        if number + 1 < count:
            docs = stored(docs, "without-leaks")
    return docs


def _filter(tests: TestItems):
    def run(batches):
        for batch in batches:
            for part in split_batch(batch):
                hashes, offsets = hashed_words(part["text"])
                index, found = find_windows(tests, hashes, offsets)
                clean = per_document(covered(found, tests.sizes[index], len(hashes)), offsets) == 0
                yield part.filter(pa.array(clean))

    return run


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, how many words of them, and of which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return leaks.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        "matches",
    )
