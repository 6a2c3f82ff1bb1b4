"""Language identification with one interpolated Kneser-Ney character model per language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.language_model import LanguageModels, Scores, fit_models, score_texts
from stratus.operators.components import stored

UNKNOWN = "und"
#: How sharply the gap in cross-entropy per character turns into a probability.
SHARPNESS = 12.0
#: Share of the texts of a language that rejection may doubt.
DOUBTED = 0.002


def identify(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """The language whose model gives each whole text the lowest cross-entropy per character.

    Returns doc_id, lang_pred, score (0 to 1, the weight of that language among all) and
    entropy. Texts that are null or hold no letter get `und` and score 0, as do all texts if
    there is no model; ties go to the first language in alphabetical order.
    """
    if not models or not models.names:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("entropy"))
    languages = models.names
    names = np.array([*languages, UNKNOWN], object)

    def run(batch: pa.RecordBatch, scores: Scores) -> dict:
        entropy, lengths = scores.cross_entropy(batch["text"], languages)
        # A text without letters is a single break.
        known = lengths > 1
        best, lowest = entropy.argmin(axis=1), entropy.min(axis=1)
        weight = 1 / np.exp(-SHARPNESS * (entropy - lowest[:, None])).sum(axis=1)
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
            "score": np.where(known, weight, 0.0),
            "entropy": lowest,
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    return score_texts(docs.select("doc_id", "text"), models, run, f"doc_id {kind}, lang_pred string, score double, entropy double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    `held_out` marks the quarter that is never learned from. `rejected` marks texts that no
    language explains well: their cross-entropy exceeds nearly all of that language's.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    learned = docs.where(~held_out & F.col("text").isNotNull()).select(F.col("lang").alias("group"), "text")
    found = stored(identify(docs, fit_models(learned, letters_only=True, modified=False)), "languages")
    limits = found.where(~held_out).groupBy("lang_pred").agg(F.percentile_approx("entropy", 1 - DOUBTED, 10_000).alias("limit"))
    return found.join(F.broadcast(limits), "lang_pred", "left").select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        ((F.col("lang_pred") == UNKNOWN) | F.coalesce(F.col("entropy") > F.col("limit"), F.lit(False))).alias("rejected"),
    )
