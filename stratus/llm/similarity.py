"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

A document's shingles are dealt into numbered classes, and the shingles of one class
together form one combination of about ten. Two similar documents differ in so few
shingles that a short prefix of their combinations must hold an equal one, so only this
prefix is indexed. Combinations are far rarer than single shingles: a passage that many
documents share brings no candidates. Candidates are then verified on the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.text import ASCII_LOWER, int64, map_chunks, mix, range_hashes, split_words, text_bytes, windows
from stratus.operators.components import connected_components, stored

#: Shingles that one verification task holds of one group of candidates.
BLOCK_SHINGLES = 8_000_000


def shingle_sets(column: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and the texts' offsets.

    A text with fewer words than a shingle has one shingle of all its words.
    """
    data, offsets = text_bytes(column)
    data = ASCII_LOWER[data]
    words = split_words(data, offsets)
    hashes, counts = range_hashes(data, words.start, words.end), np.diff(words.offsets)
    start = windows(words.offsets, words_each)
    short = np.flatnonzero((counts > 0) & (counts < words_each))
    start, end = np.append(start, words.offsets[short]), np.append(start + words_each, words.offsets[short + 1])
    shingles = range_hashes(hashes, start, end)
    document = np.searchsorted(words.offsets, start, side="right") - 1
    order = np.lexsort((shingles, document))
    shingles, document = shingles[order], document[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (document[1:] != document[:-1])
    return shingles[new], np.searchsorted(document[new], np.arange(len(column) + 1))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def set_identity(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each whole set."""
    return int64(mix(_sums(mix(shingles), offsets) + np.diff(offsets).astype(np.uint64)))


def combinations(shingles: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the indexed shingle combinations, and the set that each belongs to.

    Sets of similar size share a size level; each set is indexed at its own level and the
    next, so any two sets that can be similar meet at one level. A level fixes the number
    of classes, which exceeds the number of shingles in which two similar sets can differ.
    """
    sizes, ratio = np.diff(offsets), percent / 100
    width = -math.log(ratio) * (1 + 1e-6) if percent < 100 else 1.0
    level = np.floor(np.log(np.maximum(sizes, 1)) / width).astype(np.int64)
    most_differing = np.floor(sizes * (100 - percent) / percent + 1e-9).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    found, owners = [], []
    for own_level in (level, level + 1):
        differing = np.floor(2 * np.exp(width * (own_level + 1)) * (1 - ratio) / (1 + ratio)).astype(np.int64)
        classes = np.where(differing > 0, (3 * (differing + 1) + 1) // 2, 1)
        salt = mix(own_level.astype(np.uint64))
        of_shingle = (mix(shingles + salt[owner]) % classes[owner].astype(np.uint64)).astype(np.int64)
        first_class = np.concatenate(([0], np.cumsum(classes)))
        slot = first_class[owner] + of_shingle
        order = np.argsort(slot, kind="stable")
        slot = slot[order]
        begins = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1]))) if len(slot) else slot
        content = _sums(mix(shingles)[order], np.append(begins, len(slot)))
        slot, together = slot[begins], np.diff(np.append(begins, len(slot)))
        filled = np.searchsorted(slot, first_class)
        # A set with too few filled classes is indexed by its empty ones, too.
        sparse = np.flatnonzero((np.diff(filled) <= most_differing) & (sizes > 0))
        empty = [np.setdiff1d(np.arange(first_class[i], first_class[i + 1]), slot[filled[i] : filled[i + 1]]) for i in sparse]
        holder = np.searchsorted(first_class, slot, side="right") - 1
        # Combinations of many shingles are the rarest, so they come first in every prefix.
        largest = np.lexsort((slot, -together, holder))
        kept = np.zeros(len(slot), bool)
        kept[largest] = np.arange(len(slot)) - filled[holder] <= most_differing[holder]
        slot = np.concatenate([slot[kept], *empty]).astype(np.int64)
        content = np.concatenate((content[kept], np.zeros(len(slot) - kept.sum(), np.uint64)))
        holder = np.searchsorted(first_class, slot, side="right") - 1
        number = (slot - first_class[holder]).astype(np.uint64)
        found.append(mix(mix(content + salt[holder]) + number))
        owners.append(holder)
    return np.concatenate(found), np.concatenate(owners)


def _identify(words_each: int):
    """Per document its set's identity and size."""

    def run(batch: pa.RecordBatch) -> dict:
        shingles, offsets = shingle_sets(batch["text"], words_each)
        sizes = np.diff(offsets)
        node = pa.array(set_identity(shingles, offsets), mask=sizes == 0)
        return {"doc_id": batch["doc_id"], "node": node, "n_shingles": sizes}

    return run


def _index(words_each: int, percent: int):
    """The combinations of a chunk's distinct sets, as (node, key) rows.

    Of equal combinations in a chunk only the first is kept, so that a combination in many
    documents doesn't meet in one task. Each set that loses one shares a key of their own
    with the set that kept it.
    """

    def run(batch: pa.RecordBatch) -> dict:
        shingles, offsets = shingle_sets(batch["text"], words_each)
        sizes, node = np.diff(offsets), set_identity(shingles, offsets)
        _, first = np.unique(node, return_index=True)
        fresh = np.zeros(len(sizes), bool)
        fresh[first] = True
        fresh &= sizes > 0
        part = np.concatenate(([0], np.cumsum(sizes[fresh])))
        keys, owner = combinations(shingles[np.repeat(fresh, sizes)], part, percent)
        owner = np.flatnonzero(fresh)[owner]
        _, first, same = np.unique(keys, return_index=True, return_inverse=True)
        alone = np.zeros(len(keys), bool)
        alone[first] = True
        later, kept = node[np.unique(np.stack((owner, owner[first][same]))[:, ~alone], axis=1)]
        pair = int64(mix(mix(later.view(np.uint64)) + kept.view(np.uint64)))
        return {
            "node": np.concatenate((node[owner[alone]], later, kept)),
            "key": np.concatenate((int64(keys[alone]), pair, pair)),
        }

    return run


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All integers of many ranges, one range after the other."""
    return np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the first set of its component, walking from set to set.

    Each reached set looks for unreached ones that hold one of its rarest shingles; as many
    of these as two similar sets can differ in, and one more, can't all be missing. Shingles
    of a common passage are the last to be looked at.
    """
    sizes = np.array([len(s) for s in sets])
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    times = np.bincount(tokens)
    first = np.concatenate(([0], np.cumsum(times)))
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(tokens, kind="stable")]
    marked, root, waiting = np.zeros(len(times), np.int32), np.full(len(sets), -1), len(sets)
    for start in range(len(sets)):
        if root[start] >= 0:
            continue
        root[start], frontier, waiting = start, [start], waiting - 1
        while frontier and waiting:
            at = frontier.pop()
            own = tokens[offsets[at] : offsets[at + 1]]
            look = len(own) - -(-percent * len(own) // 100) + 1
            rarest = own[np.argsort(times[own], kind="stable")[:look]]
            near = holders[_ranges(first[rarest], times[rarest])]
            near = np.unique(near[root[near] < 0])
            near = near[100 * np.minimum(sizes[near], len(own)) >= percent * np.maximum(sizes[near], len(own))]
            if not len(near):
                continue
            marked[own] = 1
            shared = marked[tokens[_ranges(offsets[near], sizes[near])]]
            common = np.add.reduceat(shared, np.concatenate(([0], np.cumsum(sizes[near])[:-1])))
            marked[own] = 0
            linked = near[100 * common >= percent * (len(own) + sizes[near] - common)]
            root[linked] = start
            waiting -= len(linked)
            frontier += linked.tolist()
    return root


def _verify(percent: int):
    """True components of one group of candidate sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("node")
        nodes = table["node"].to_numpy()
        root = similar_groups([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], percent)
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by chains of similar pairs.

    `docs` has a distinct integer doc_id, and text. Two documents are linked when their sets
    of distinct `words_each`-word shingles (ASCII letters lower-cased) have a Jaccard
    similarity of at least `percent` / 100. Returns doc_id, n_shingles and component_id, the
    smallest doc_id of the group. Null texts and texts without words have no shingles and
    are groups of their own, as are rows without a doc_id that nothing is linked to.
    """
    columns = {"doc_id": "doc_id", "text": "text"}
    signed = stored(map_chunks(docs, columns, _identify(words_each), "doc_id long, node long, n_shingles long"), "sets")
    # The keys outweigh the texts' sets by far, so they go straight into their one shuffle.
    keyed = map_chunks(docs, {"text": "text"}, _index(words_each, percent), "node long, key long")
    lowest = F.min("node").over(Window.partitionBy("key"))
    candidates = keyed.select(F.col("node").alias("a"), lowest.alias("b")).where("b < a")
    groups = connected_components(candidates)
    links = _verified(docs, signed, groups, words_each, percent)
    sets = signed.select("doc_id", "n_shingles", "node").join(
        links.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left"
    )
    sets = sets.withColumn("root", F.coalesce("root", "node"))
    first = sets.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("first"))
    return sets.join(first, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )


def remove_near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of `docs`, all columns included, of each group: that of the smallest doc_id."""
    surplus = near_duplicates(docs, words_each, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def _verified(docs: DataFrame, signed: DataFrame, groups: DataFrame, words_each: int, percent: int) -> DataFrame:
    """True components among candidate groups, as (a, b) from each set to its component's."""
    roots = groups.select("root").distinct().select(F.col("root").alias("node"), "root")
    members = signed.join(groups.unionByName(roots), "node").groupBy("root", "node", "n_shingles").agg(
        F.min("doc_id").alias("doc_id")
    )
    members = stored(members, "candidates")
    # A group beyond one task's share is cut into blocks, and every two blocks meet in one task.
    blocks = members.groupBy("root").agg((1 + F.floor(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))

    def sets(batch: pa.RecordBatch) -> dict:
        shingles, offsets = shingle_sets(batch["text"], words_each)
        # Where an id is repeated, another row's text may come along.
        own = pa.array(set_identity(shingles, offsets) == batch["node"].to_numpy())
        sets = [shingles[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        columns = {**{c: batch[c] for c in ("root", "node", "n_shingles")}, "shingles": pa.array(sets, pa.binary())}
        return {name: column.filter(own) for name, column in columns.items()}

    # The members grow with the corpus, so they aren't broadcast, however few they are now.
    texts = docs.select("doc_id", "text").join(members.hint("merge"), "doc_id")
    columns = {c: c for c in ("root", "node", "n_shingles", "text")}
    whole = map_chunks(texts, columns, sets, "root long, node long, n_shingles long, shingles binary").join(blocks, "root")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    paired = whole.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = paired.select(
        "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "n_shingles", "shingles"
    )
    links = stored(tasks.groupBy("root", "i", "j").applyInArrow(_verify(percent), "a long, b long"), "links")
    if blocks.where("blocks > 1").isEmpty():
        return links
    return connected_components(links).select(F.col("node").alias("a"), F.col("root").alias("b"))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose three-word shingles are at least 90 % alike."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words_each=3, percent=90)
