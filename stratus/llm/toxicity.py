"""Toxicity severity by cumulative-link ordinal regression on sparse word features.

One weight vector is shared by all severity thresholds: P(severity > k) is the logistic
function of (score - threshold k), and a document's severity is the expected grade. The
features are which words and word beginnings a text holds, so that inflected and compound
insults count. The labels only say toxic or not; toxic texts are graded for training by
how dense their telling words are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.text import ALPHANUMERIC, map_chunks, range_hashes, split_batch, split_words, text_bytes
from stratus.operators.components import stored

#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 10_000
FEATURES = 1_000
FEATURE_BITS = 22
PREFIX_BYTES = (4, 5, 6, 7, 8, 10)
GRADES = 3


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (document, feature) pairs of a chunk, as two arrays, and words per document."""
    lowered = pa.array([(t or "").lower() for t in column.to_pylist()], pa.large_string())
    data, offsets = text_bytes(lowered)
    words = split_words(data, offsets, ALPHANUMERIC)
    document = words.document
    # The byte after a whole word tells it from a beginning.
    parts, owners = [range_hashes(data, words.start, words.end) ^ np.uint64(1 << 40)], [document]
    for length in PREFIX_BYTES:
        long = words.end - words.start >= length
        parts.append(range_hashes(data, words.start[long], words.start[long] + length))
        owners.append(document[long])
    features = (np.concatenate(parts) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    pairs, times = np.unique(np.concatenate(owners) << FEATURE_BITS | features, return_counts=True)
    document, features, counts = pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1), np.diff(words.offsets)
    # Some words only tell when a text keeps using them, so frequent use is a feature of its own.
    often = (times > 1) & (100 * times >= counts[document])
    document = np.concatenate((document, document[often]))
    features = np.concatenate((features, features[often] | 1 << FEATURE_BITS))
    order = np.argsort(document, kind="stable")
    return document[order], features[order], counts


@dataclass
class SeverityModel:
    """Weights of the chosen features, and the ascending thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chosen(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which features the model knows, and their places in its arrays."""
        if not len(self.features):
            return np.zeros(len(features), bool), np.zeros(len(features), np.int64)
        at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
        return self.features[at] == features, at

    def exceed(self, column: pa.Array) -> np.ndarray:
        """P(severity > k) of every text, a column for each k."""
        document, features, _ = text_features(column)
        known, at = self.chosen(features)
        score = np.bincount(document[known], self.weights[at[known]], minlength=len(column))
        return _logistic(score[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_grades(present: np.ndarray, grades: np.ndarray, decay: float = 2e-4, passes: int = 400):
    """Maximum-likelihood weights and thresholds for a 0/1 matrix, by accelerated descent."""
    rows, classes = len(grades), GRADES
    weights = np.zeros(present.shape[1])
    share = np.array([(grades <= k).mean() for k in range(classes - 1)]).clip(0.01, 0.99)
    thresholds = np.log(share / (1 - share))
    speed_w, speed_t = np.zeros_like(weights), np.zeros_like(thresholds)
    rate = 4.0 / max(1.0, present.sum(axis=1).mean())
    for _ in range(passes):
        ahead_w, ahead_t = weights + 0.9 * speed_w, thresholds + 0.9 * speed_t
        score = present @ ahead_w
        edges = np.concatenate(([-np.inf], ahead_t, [np.inf]))
        below, upto = _logistic(edges[grades] - score), _logistic(edges[grades + 1] - score)
        inside = np.maximum(upto - below, 1e-9)
        pull_w = present.T @ (1 - below - upto) / rows + decay * ahead_w
        pull_t = np.array(
            [
                ((grades == k + 1) * below * (1 - below) / inside - (grades == k) * upto * (1 - upto) / inside).mean()
                for k in range(classes - 1)
            ]
        )
        speed_w, speed_t = 0.9 * speed_w - rate * pull_w, 0.9 * speed_t - rate * pull_t
        weights, thresholds = weights + speed_w, np.maximum.accumulate(thresholds + speed_t)
    return weights, thresholds


def fit_severity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fit on at most `rows` labelled documents, chosen by a hash of their ids.

    `docs` has doc_id and text, `labels` has doc_id and toxic (0 or 1); rows with a null in
    either are left out. Without toxic or without clean examples every text gets grade 0.
    """
    labelled = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "toxic").limit(rows)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "labelled")
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.full(GRADES - 1, 30.0))

    def tally(batch: pa.RecordBatch) -> dict:
        document, features, _ = text_features(batch["text"])
        toxic = batch["toxic"].to_numpy()[document]
        names, at = np.unique(features, return_inverse=True)
        return {
            "feature": names,
            "toxic": np.bincount(at, toxic, len(names)).astype(np.int64),
            "clean": np.bincount(at, 1 - toxic, len(names)).astype(np.int64),
        }

    tallies = map_chunks(sample, {"text": "text", "toxic": "toxic"}, tally, "feature long, toxic long, clean long")
    counted = tallies.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic_rate, clean_rate = (F.col("toxic") + 0.5) / (totals[1] + 1), (F.col("clean") + 0.5) / (totals[0] + 1)
    # How many standard errors the log odds ratio lies from none.
    strength = F.log(toxic_rate / clean_rate) / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = counted.where("toxic + clean >= 3").orderBy(F.abs(strength).desc(), "feature").limit(FEATURES)
    best = best.withColumn("telling", strength > 2).orderBy("feature").toPandas()
    model = SeverityModel(best["feature"].to_numpy(), best["telling"].to_numpy(float), np.zeros(GRADES - 1))

    def present(batch: pa.RecordBatch) -> dict:
        document, features, words = text_features(batch["text"])
        known, at = model.chosen(features)
        document, at = document[known], at[known]
        telling = np.bincount(document, model.weights[at], batch.num_rows)
        bounds = np.searchsorted(document, np.arange(batch.num_rows + 1)).astype(np.int32)
        return {
            "toxic": batch["toxic"],
            "density": telling / np.maximum(words, 1),
            "features": pa.ListArray.from_arrays(bounds, pa.array(at)),
        }

    schema = "toxic int, density double, features array<long>"
    examples = map_chunks(sample, {"text": "text", "toxic": "toxic"}, present, schema).toArrow()
    matrix = np.zeros((len(examples), len(model.features)), np.float32)
    lists = examples["features"].combine_chunks()
    matrix[np.repeat(np.arange(len(examples)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()] = 1
    toxic, density = examples["toxic"].to_numpy(), examples["density"].to_numpy()
    grades = np.where(toxic > 0, 1 + (density >= np.median(density[toxic > 0])), 0)
    weights, thresholds = fit_grades(matrix, grades)
    return SeverityModel(model.features, weights, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Severity of every whole text: doc_id, severity (expected grade, 0 to 2), grade (the
    most severe one that is likelier than not) and toxic (grade above 0).

    Null and empty texts hold no features and get the grade of such a text.
    """

    def run(batch: pa.RecordBatch) -> dict:
        exceed = model.exceed(batch["text"])
        grade = (exceed >= 0.5).sum(axis=1)
        return {"doc_id": batch["doc_id"], "severity": exceed.sum(axis=1), "grade": grade.astype(np.int32), "toxic": grade > 0}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_chunks(docs, {"doc_id": "doc_id", "text": "text"}, run, f"doc_id {kind}, severity double, grade int, toxic boolean")


def remove_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Keep the rows of `docs`, all columns included, whose text isn't toxic."""

    def run(batches):
        for batch in batches:
            for part in split_batch(batch):
                yield part.filter(pa.array(model.exceed(part["text"])[:, 0] < 0.5))

    return docs.mapInArrow(run, docs.schema)


def document_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity severity of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_severity(docs, fit_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
