"""Passages that repeat across documents: what they share, and how to find them all.

A window is a run of symbols (bytes or words) of fixed length. Every window names one of
its short substrings as its anchor, the one with the lowest hash, so equal windows in two
documents have equal anchors. Anchors are a twentieth of all positions; only anchors that
more than one document has lead anywhere. The text around those, their contexts, goes to
shards by anchor, where an index finds the equal windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.text import int64, map_chunks, range_hashes, windows
from stratus.operators.components import stored

RANGES = "array<struct<start: long, end: long>>"


@dataclass
class Contexts:
    """Distinct anchor contexts of a shard, laid end to end.

    Context i has symbols[offsets[i]:offsets[i + 1]]; its anchor begins `lead[i]` symbols in;
    `document[i]` is the smallest document that has it.
    """

    symbols: np.ndarray
    offsets: np.ndarray
    lead: np.ndarray
    document: np.ndarray


@dataclass(frozen=True)
class Repeats:
    """How to find repeated windows.

    `symbols` turns texts into an array of symbols and the texts' offsets. `lowest` gives,
    for every window of every context in order, the smallest document that has an equal one.
    `digest` makes the result columns from texts and, per text, the removed symbols.
    """

    window: int
    anchor: int
    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    lowest: Callable[[Contexts, int], np.ndarray]
    digest: Callable[[pa.Array, list[list[dict]]], dict]
    columns: str

    def anchors(self, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchors of all windows: hash, place, first window and number of windows of each."""
        start = windows(offsets, self.window)
        if not len(start):
            return np.zeros(0, np.uint64), start, start, start
        span = self.window - self.anchor + 1
        whole = windows(offsets, self.anchor)
        hashes = np.full(len(values), np.iinfo(np.uint64).max)
        hashes[whole] = range_hashes(values, whole, whole + self.anchor)
        # The upper bits of the hash, then the place: the minimum of a span names its place.
        bits = np.uint64(len(values).bit_length())
        best = hashes >> bits << bits | np.arange(len(values), dtype=np.uint64)
        reach = 1
        while reach < span:
            step = min(reach, span - reach)
            best[:-step] = np.minimum(best[:-step], best[step:])
            reach += step
        place = (best[start] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        new = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1))))
        return hashes[place[new]], place[new], start[new], np.diff(np.append(new, len(start)))

    def find(self, docs: DataFrame) -> DataFrame:
        """Remove what repeats from earlier documents; one row per document with `columns`.

        A symbol is removed if a window that covers it also lies in a document with a smaller
        doc_id. `docs` has an integer doc_id, and text. Null and empty texts have no symbols.
        Rows that share a doc_id should be copies of each other; they give equal results.
        Rows without a doc_id neither lose text nor make others lose any.
        """
        docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        joined = docs.join(stored(self._shared(docs), "shared"), "doc_id", "left")
        names = [c.split()[0] for c in self.columns.split(", ")]

        def settle(batch: pa.RecordBatch) -> dict:
            """Texts without shared anchors are done; the others are kept for the next steps."""
            done = pa.array(batch["places"].is_null())
            results = self.digest(batch["text"], [[]] * batch.num_rows)
            return {
                "doc_id": batch["doc_id"],
                **{n: results[n] for n in names},
                "text": pa.array(np.where(done, None, batch["text"].to_numpy(zero_copy_only=False)), pa.string()),
                "places": batch["places"],
            }

        columns = {c: c for c in ("doc_id", "text", "places")}
        schema = f"doc_id long, {self.columns}, text string, places array<long>"
        settled = stored(map_chunks(joined, columns, settle, schema), "settled")
        suspects = settled.where("places IS NOT NULL").select(*columns)
        repeated = stored(self._repeated(suspects), "repeated")
        removed = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

        def finish(batch: pa.RecordBatch) -> dict:
            return {"doc_id": batch["doc_id"], **self.digest(batch["text"], [r or [] for r in batch["ranges"].to_pylist()])}

        rest = map_chunks(
            suspects.join(removed, "doc_id", "left"), {c: c for c in ("doc_id", "text", "ranges")}, finish, f"doc_id long, {self.columns}"
        )
        return settled.where("places IS NULL").select("doc_id", *names).unionByName(rest)

    def _shared(self, docs: DataFrame) -> DataFrame:
        """Per document the first windows of its anchors that other documents have, too."""

        def run(batch: pa.RecordBatch) -> dict:
            values, offsets = self.symbols(batch["text"])
            key, _, first, _ = self.anchors(values, offsets)
            owner = np.searchsorted(offsets, first, side="right") - 1
            # An anchor in several documents of a chunk goes on once; the others are known to
            # be shared and get a key of their own, so a common passage doesn't fill one task.
            _, leader, at = np.unique(key, return_index=True, return_inverse=True)
            foreign = owner != owner[leader[at]]
            known = np.bincount(at, foreign, len(leader))[at] > 0
            key = np.where(foreign, key + (first + 1).astype(np.uint64), key)
            return {
                "key": int64(key),
                "doc_id": batch["doc_id"].to_numpy()[owner],
                "place": (first - offsets[owner]) * 2 + known,
            }

        rows = docs.where("doc_id IS NOT NULL")
        anchors = map_chunks(rows, {"doc_id": "doc_id", "text": "text"}, run, "key long, doc_id long, place long")
        alike = Window.partitionBy("key")
        low, high = F.min("doc_id").over(alike), F.max("doc_id").over(alike)
        shared = anchors.withColumns({"low": low, "high": high}).where("low < high OR place % 2 = 1")
        return shared.groupBy("doc_id").agg(F.collect_list(F.expr("place DIV 2")).alias("places"))

    def _repeated(self, suspects: DataFrame) -> DataFrame:
        """Ranges of windows that an earlier document has: doc_id, start and end."""

        def cut(batch: pa.RecordBatch) -> dict:
            values, offsets = self.symbols(batch["text"])
            key, place, first, count = self.anchors(values, offsets)
            owner = np.searchsorted(offsets, first, side="right") - 1
            lists = batch["places"]
            asked = offsets[np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())] + lists.flatten().to_numpy()
            keep = np.isin(first, asked)
            key, place, first, count, owner = (x[keep] for x in (key, place, first, count, owner))
            ends = first + count - 1 + self.window
            return {
                "key": int64(key),
                "doc_id": batch["doc_id"].to_numpy()[owner],
                "start": first - offsets[owner],
                "lead": place - first,
                "context": pa.array([values[a:b].tobytes() for a, b in zip(first, ends, strict=True)], pa.binary()),
                "width": np.full(len(key), values.itemsize),
            }

        columns = {c: c for c in ("doc_id", "text", "places")}
        schema = "key long, doc_id long, start long, lead long, context binary, width long"
        contexts = map_chunks(suspects, columns, cut, schema)
        shards = contexts.repartition("key").sortWithinPartitions("key", "doc_id")
        return shards.mapInArrow(self._search, "doc_id long, start long, end long")

    def _search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search a shard, batch by batch in the order of anchors and documents.

        Of an anchor that goes on in the next batch, only contexts with a window that no
        earlier document has are carried over; they are all that later documents can match.
        """
        carried = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            old = 0 if carried is None else len(carried)
            if old:
                table = pa.concat_tables([carried, table]).combine_chunks()
            if not len(table):
                continue
            repeated, counts = self._windows(table)
            row = np.repeat(np.arange(len(table)), counts)
            first = np.concatenate(([0], np.cumsum(counts)))
            edge = np.diff(np.concatenate(([0], repeated.astype(np.int8), [0])))
            inner = first[1:-1]
            # A run of repeated windows ends with its context.
            both = inner[repeated[inner] & repeated[inner - 1]]
            begins, ends = np.sort(np.append(np.flatnonzero(edge == 1), both)), np.sort(np.append(np.flatnonzero(edge == -1), both))
            new = row[begins] >= old
            begins, ends = begins[new], ends[new]
            at = row[begins]
            start = table["start"].to_numpy()[at] + begins - first[at]
            document = table["doc_id"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(document[at]), pa.array(start), pa.array(start + ends - begins - 1 + self.window)], ["doc_id", "start", "end"]
            )
            key = table["key"].to_numpy()
            fresh = np.add.reduceat(~repeated, first[:-1]) > 0
            carried = table.filter(pa.array(fresh & (key == key[-1])))

    def _windows(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """For every window of every row whether an earlier document has it; windows per row."""
        width = table["width"][0].as_py()
        dtype, texts = (np.uint8 if width == 1 else np.uint64), table["context"].to_pylist()
        numbers: dict[bytes, int] = {}
        lead, document = table["lead"].to_numpy(), table["doc_id"].to_numpy()
        # Equal contexts have equal anchors at equal places.
        same = np.array([numbers.setdefault(t, len(numbers)) for t in texts])
        earliest = np.full(len(numbers), np.iinfo(np.int64).max)
        np.minimum.at(earliest, same, document)
        leads = np.zeros(len(numbers), np.int64)
        leads[same] = lead
        sizes = np.array([len(t) // width for t in numbers])
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        contexts = Contexts(np.frombuffer(b"".join(numbers), dtype), offsets, leads, earliest)
        lowest, per_context = self.lowest(contexts, self.window), sizes - self.window + 1
        begins = np.concatenate(([0], np.cumsum(per_context)[:-1]))
        counts = per_context[same]
        at = np.repeat(begins[same] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
        return lowest[at] < np.repeat(document, counts), counts


def removed_mask(ranges: list[list[dict]], offsets: np.ndarray) -> np.ndarray:
    """Which symbols of all texts lie in their text's ranges."""
    change = np.zeros(int(offsets[-1]) + 1, np.int64)
    for i, own in enumerate(ranges):
        for r in own:
            change[offsets[i] + r["start"]] += 1
            change[offsets[i] + r["end"]] -= 1
    return np.cumsum(change[:-1]) > 0
