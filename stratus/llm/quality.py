"""Quality rules for documents: simple counts, and perplexity within a band per language.

A modified Kneser-Ney model of each language, counted over all documents, gives every text
a perplexity. Texts far below the band of their language repeat themselves, texts far above
it aren't prose.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.language_model import Scores, fit_models, score_texts
from stratus.llm.text import covered, mix, per_document, range_hashes, split_words, text_bytes, windows
from stratus.operators.components import stored

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
REPEATED_PERCENT = 50
#: The band reaches this many times as far from the median as the quartiles do.
BAND = 5.0


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Words, characters in words, symbols, repeated lines, and words in repeated triples."""
    data, offsets = text_bytes(column)
    words = split_words(data, offsets)
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, words.start, 1)
    np.add.at(inside, words.end, -1)
    in_word = np.cumsum(inside[:-1]) > 0
    begins_character = (data & 0xC0) != 0x80
    symbol = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))

    hashes = range_hashes(data, words.start, words.end)
    start = windows(words.offsets, 3)
    document = words.document
    triples = mix(range_hashes(hashes, start, start + 3) + document[start].astype(np.uint64))
    _, at, times = np.unique(triples, return_inverse=True, return_counts=True)
    repeated = covered(start[times[at] > 1], 3, len(hashes))

    breaks = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    line_start = line_start[line_start < len(data)]
    next_break = np.append(breaks, len(data))[np.searchsorted(breaks, line_start)]
    owner = np.searchsorted(offsets, line_start, side="right") - 1
    line_end = np.minimum(next_break, offsets[owner + 1])
    with_word = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_start, line_end, owner = line_start[with_word], line_end[with_word], owner[with_word]
    lines = mix(range_hashes(data, line_start, line_end) + owner.astype(np.uint64))
    _, first = np.unique(lines, return_index=True)
    again = np.ones(len(lines), np.int64)
    again[first] = 0
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": per_document(in_word & begins_character, offsets),
        "n_symbols": per_document(symbol, offsets),
        "n_dup_lines": np.bincount(owner, again, len(column)).astype(np.int64),
        "n_repeat_words": per_document(repeated, words.offsets),
    }


def judge_quality(docs: DataFrame) -> DataFrame:
    """Apply all rules to (doc_id, lang, text) rows.

    Returns doc_id, the counts, base_failed (too few words, or too many in repeated triples),
    perplexity and kept. Null and empty texts have no words and fail; documents without a
    language share one model. Repeated rows are judged alike.
    """
    grouped = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("group"))
    models = fit_models(grouped.select("group", "text"), letters_only=False, modified=True)

    def run(batch: pa.RecordBatch, scores: Scores) -> dict:
        counts, groups = text_counts(batch["text"]), np.array(batch["group"].to_pylist(), object)
        entropy = np.zeros(batch.num_rows)
        for name in set(groups):
            own = np.flatnonzero(groups == name)
            entropy[own] = scores.cross_entropy(batch["text"].take(pa.array(own)), [name])[0][:, 0]
        return {"doc_id": batch["doc_id"], "group": batch["group"], **counts, "entropy": entropy}

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, group string, {', '.join(f'{n} long' for n in names)}, entropy double"
    judged = score_texts(grouped, models, run, schema, own_group=True).withColumn(
        "base_failed",
        (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words")),
    )
    judged = stored(judged, "quality")
    # Copies of a text count once: many of them would narrow the band to nothing.
    distinct = judged.where(~F.col("base_failed")).select("group", "entropy").distinct()
    quartiles = F.percentile_approx("entropy", [0.25, 0.5, 0.75], 10_000)
    bands = distinct.groupBy("group").agg(quartiles.alias("p"))
    middle = F.col("p")[1]
    bands = bands.select(
        "group", (middle - BAND * (middle - F.col("p")[0])).alias("low"), (middle + BAND * (F.col("p")[2] - middle)).alias("high")
    )
    within = F.coalesce(F.col("entropy").between(F.col("low"), F.col("high")), F.lit(False))
    return judged.join(F.broadcast(bands), "group", "left").select(
        "doc_id", *names, "base_failed", (~F.col("base_failed") & within).alias("kept"), F.exp("entropy").alias("perplexity")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
