"""Character n-gram language models with Kneser-Ney smoothing, one per group of documents.

A model is a table of all n-grams of whole texts, of any size, and is never held in one place:
texts are scored in portions, each of which meets the probabilities of its own n-grams. A
character takes 12 bits, so an n-gram of five is one integer, its context is that integer
shifted, and its shorter suffixes are its lower bits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.text import map_chunks, split_batch
from stratus.operators.components import stored

ORDER = 5
BITS = 12
#: Log probabilities are summed as multiples of 1 / SCALE: exactly, so that copies of a text score alike.
SCALE = 1 << 24
#: Bytes of text that are scored together. Larger portions repeat fewer n-grams.
PORTION_BYTES = 64 << 20
BREAK = 1


@lru_cache(maxsize=2)
def symbol_table(letters_only: bool) -> np.ndarray:
    """The 12-bit symbol of every code point; white space, and non-letters if unwanted, is BREAK."""
    table = np.arange(0x110000, dtype=np.int64) % ((1 << BITS) - 2) + 2
    for point in range(0x110000):
        char = chr(point)
        if char.isspace() or (letters_only and not char.isalpha()):
            table[point] = BREAK
        elif char.isdigit():
            table[point] = ord("0") + 2
    return table


def text_grams(column: pa.Array, letters_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character of the lower-cased texts, and the texts' offsets.

    Runs of breaks count as one. What would lie before a text's start is 0.
    """
    texts = [" " + (t or "").lower() + " " for t in column.to_pylist()]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = symbol_table(letters_only)[points]
    document = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != BREAK) | (symbols[:-1] != BREAK) | (document[1:] != document[:-1])
    symbols, document = symbols[keep], document[keep]
    place = np.arange(len(symbols)) + (ORDER - 1) * (document + 1)
    padded = np.zeros(len(symbols) + (ORDER - 1) * (len(texts) + 1), np.int64)
    padded[place] = symbols
    grams = symbols.copy()
    for back in range(1, ORDER):
        grams |= padded[place - back] << (BITS * back)
    return grams, np.searchsorted(document, np.arange(len(texts) + 1))


def _lowest(order: int) -> int:
    return (1 << (BITS * order)) - 1


def _discounts(modified: bool) -> Column:
    """What is taken from n-grams seen once, twice, and more often: an aggregate over all `n`."""
    n1, n2, n3, n4 = (F.greatest(F.lit(1), F.count_if(F.col("n") == k)) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    if not modified:
        return F.array(y, y, y)
    taken = [(1 - 2 * y * n2 / n1, 0.95), (2 - 3 * y * n3 / n2, 1.9), (3 - 4 * y * n4 / n3, 2.9)]
    return F.array(*[F.least(F.greatest(value, F.lit(0.05)), F.lit(most)) for value, most in taken])


@dataclass
class LanguageModels:
    """The models called `names`: how often each n-gram occurs, as rows of (group, gram, n)."""

    names: list[str]
    counts: DataFrame
    letters_only: bool
    modified: bool

    def probabilities(self, wanted: DataFrame | None = None) -> DataFrame:
        """Log probability of the last character of n-grams after the others (group, gram, log_p).

        Covers each model's own n-grams and, in every model, the distinct `gram` of `wanted`.
        """
        rows = self.counts
        if wanted is not None:
            names = F.explode(F.array(*[F.lit(name) for name in self.names]))
            asked = wanted.select(names.alias("group"), "gram", F.lit(0).cast("long").alias("n"))
            rows = rows.unionByName(asked).groupBy("group", "gram").agg(F.sum("n").alias("n"))
        orders = [stored(rows, "grams")]
        for n in range(ORDER - 1, 0, -1):
            # Lower orders count in how many different contexts an n-gram occurs.
            shorter = F.col("gram").bitwiseAND(_lowest(n)).alias("gram")
            orders.append(stored(orders[-1].groupBy("group", shorter).agg(F.count_if(F.col("n") > 0).alias("n")), "grams"))
        found = None
        for n, grams in enumerate(reversed(orders), 1):
            sizes = grams.groupBy("group").agg(_discounts(self.modified).alias("taken"), (1 / (F.count_if(F.col("n") > 0) + 1)).alias("uniform"))
            context = Window.partitionBy("group", F.shiftright("gram", BITS))
            count = F.col("n")
            taken = F.when(count > 0, F.least(F.element_at("taken", F.least(count, F.lit(3)).cast("int")), count)).otherwise(0.0)
            total = F.sum(count).over(context)
            rows = grams.join(F.broadcast(sizes), "group").select(
                "group", "gram", "uniform",
                F.when(total > 0, (count - taken) / total).otherwise(0.0).alias("own"),
                # What a context leaves to the next lower order; an unknown one leaves all.
                F.when(total > 0, F.sum(taken).over(context) / total).otherwise(1.0).alias("left"))
            if found is None:
                lower = F.col("uniform")
            else:
                rows = rows.withColumn("suffix", F.col("gram").bitwiseAND(_lowest(n - 1)))
                rows = rows.join(found.select("group", F.col("gram").alias("suffix"), F.col("p").alias("lower")), ["group", "suffix"])
                lower = F.col("lower")
            found = rows.select("group", "gram", (F.col("own") + F.col("left") * lower).alias("p"))
        return found.select("group", "gram", F.log("p").cast("float").alias("log_p"))


def fit_models(docs: DataFrame, letters_only: bool, modified: bool) -> LanguageModels:
    """One model for each value of `group`, from all n-grams of all whole texts of (group, text) rows.

    Rows with a null group are left out.
    """

    def count(batch: pa.RecordBatch) -> dict:
        grams, offsets = text_grams(batch["text"], letters_only)
        groups = batch["group"].to_pylist()
        names = sorted(set(groups))
        number = np.repeat(np.array([names.index(g) for g in groups], np.int64), np.diff(offsets))
        parts = [np.unique(grams[number == k], return_counts=True) for k in range(len(names))]
        return {
            "group": pa.array(np.repeat(np.array(names, object), [len(g) for g, _ in parts]), pa.string()),
            "gram": np.concatenate([g for g, _ in parts]),
            "n": np.concatenate([n for _, n in parts]),
        }

    rows = docs.where("`group` IS NOT NULL")
    counted = map_chunks(rows, {"group": "group", "text": "text"}, count, "group string, gram long, n long")
    counts = stored(counted.groupBy("group", "gram").agg(F.sum("n").alias("n")), "gram-counts")
    names = sorted(row[0] for row in counts.select("group").distinct().collect())
    return LanguageModels(names, counts, letters_only, modified)


@dataclass
class Scores:
    """The sorted n-grams of a portion of texts, and their log probabilities in each model, times SCALE."""

    grams: np.ndarray
    log_p: dict[str, np.ndarray]
    letters_only: bool

    def cross_entropy(self, column: pa.Array, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log probability of a character for each text and model, and text lengths."""
        grams, offsets = text_grams(column, self.letters_only)
        at = np.searchsorted(self.grams, grams)
        lengths, out = np.diff(offsets), np.zeros((len(column), len(names)))
        for k, name in enumerate(names):
            sums = np.concatenate(([0], np.cumsum(self.log_p[name][at])))
            out[:, k] = (sums[offsets[:-1]] - sums[offsets[1:]]) / SCALE / np.maximum(lengths, 1)
        return out, lengths


def score_texts(docs: DataFrame, models: LanguageModels, function: Callable[[pa.RecordBatch, Scores], dict],
                schema: str, own_group: bool = False) -> DataFrame:
    """Apply `function` to batches of `docs` (doc_id, text and others) and the scores of their n-grams.

    It returns the columns of `schema` by name. With `own_group`, the models were fitted on
    these very texts, and each text is only scored by the model of its group.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = max(2 * docs.sparkSession.sparkContext.defaultParallelism, size // PORTION_BYTES)
    # More partitions than portions, so that few of them hold several.
    partitions = max(4 * portions, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    portion = F.pmod(F.xxhash64("doc_id"), F.lit(portions)).alias("_portion")
    letters_only, names = models.letters_only, models.names

    def distinct(texts: pa.Table) -> pa.Table:
        parts = [np.unique(text_grams(part["text"], letters_only)[0])
                 for batch in texts.combine_chunks().to_batches() for part in split_batch(batch)]
        grams = np.unique(np.concatenate(parts))
        return pa.table({"_portion": np.full(len(grams), texts["_portion"][0].as_py()), "gram": grams})

    asked = docs.select(portion, "text").repartition(partitions, "_portion").groupBy("_portion").applyInArrow(distinct, "_portion long, gram long")
    asked = stored(asked, "asked-grams")
    scores = asked
    if names:
        known = models.probabilities(None if own_group else asked.select("gram").distinct())
        columns = [F.max(F.when(F.col("group") == name, F.col("log_p"))).alias(f"p{k}") for k, name in enumerate(names)]
        scores = asked.join(stored(known.groupBy("gram").agg(*columns), "gram-scores"), "gram")

    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found["gram"].to_numpy())
        log_p = {name: np.rint(np.nan_to_num(found[f"p{k}"].to_numpy()[order].astype(float)) * SCALE).astype(np.int64)
                 for k, name in enumerate(names)}
        scores = Scores(found["gram"].to_numpy()[order], log_p, letters_only)
        parts = [function(part, scores) for batch in texts.combine_chunks().to_batches() for part in split_batch(batch)]
        return pa.Table.from_batches([pa.RecordBatch.from_pydict(part) for part in parts])

    dealt = docs.select("*", portion).repartition(partitions, "_portion")
    return dealt.groupBy("_portion").cogroup(scores.groupBy("_portion")).applyInArrow(run, schema)
