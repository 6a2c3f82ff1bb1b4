"""Document fingerprints: every shingle hash below a fixed threshold.

Two documents keep or leave out a shingle alike, whatever their lengths, so the kept hashes
of a short text can be sought in those of a long one, and the fingerprint of a union is the
union of fingerprints. A text with few shingles below the threshold keeps its LEAST_HASHES
smallest instead, which merge in the same way. All work is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.operators.components import stored

SHINGLE_WORDS = 5
KEPT_ONE_IN = 8
LEAST_HASHES = 32
SPACES = " \t\n\x0b\f\r"

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_THRESHOLD = _LOWEST + (1 << 64) // KEPT_ONE_IN


def _kept(hashes: Column) -> Column:
    """The hashes below the threshold, or the smallest ones if these are few; sorted."""
    below = F.array_distinct(F.filter(hashes, lambda h: h < F.lit(_THRESHOLD)))
    smallest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, LEAST_HASHES)
    return F.when(F.size(below) >= LEAST_HASHES, F.sort_array(below)).otherwise(smallest)


def with_fingerprint(frame: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column as a sorted array of hashes.

    Shingles are SHINGLE_WORDS consecutive words; a shorter text is one shingle, and one
    without words (or null) has an empty fingerprint.
    """
    words, hashes = f"{name}_words", f"{name}_hashes"
    trimmed = F.btrim(F.col(text), F.lit(SPACES))
    shingles = F.transform(
        F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS),
        lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(SHINGLE_WORDS)]),
    )
    return (
        frame.withColumn(words, F.when(F.length(trimmed) > 0, F.split(trimmed, f"[{SPACES}]+")))
        .withColumn(
            hashes,
            F.when(F.size(words) >= SHINGLE_WORDS, shingles)
            .when(F.size(words) > 0, F.array(F.xxhash64(words)))
            .otherwise(F.array().cast("array<long>")),
        )
        .withColumn(name, _kept(F.col(hashes)))
        .drop(words, hashes)
    )


def merged(left: Column, right: Column) -> Column:
    """The fingerprint of both texts' shingles together."""
    return _kept(F.array_union(left, right))


def _shared_range(left: Column, right: Column) -> tuple[Column, Column, Column]:
    """How many hashes each fingerprint and both have in the range that both know fully."""
    def reach(hashes: Column) -> Column:
        return F.when(F.size(hashes) < LEAST_HASHES, F.lit(_HIGHEST)).otherwise(
            F.greatest(F.lit(_THRESHOLD - 1), F.element_at(hashes, -1)))

    end = F.least(reach(left), reach(right))
    return tuple(F.size(F.filter(h, lambda x: x <= end)) for h in (left, right, F.array_intersect(left, right)))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common shingles among all of two texts; 1 if neither has any."""
    ours, theirs, common = _shared_range(left, right)
    every = ours + theirs - common
    return F.when(every == 0, F.lit(1.0)).otherwise(common / every)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of one text's shingles that another has; 1 if it has none."""
    ours, _, common = _shared_range(part, whole)
    return F.when(F.size(part) == 0, F.lit(1.0)).when(ours == 0, F.lit(0.0)).otherwise(common / ours)


def as_text(hashes: Column) -> Column:
    """A fingerprint as one string, 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def _followers(keys: DataFrame) -> DataFrame:
    """Each distinct key with the next one in ascending order; the first follows the last.

    Keys are dealt into ranges, and only the first key of each range goes through one task.
    """
    ranges = stored(keys.repartitionByRange("key").withColumn("range", F.spark_partition_id()), "ranges")
    firsts = ranges.groupBy("range").agg(F.min("key").alias("first"))
    later = Window.orderBy("range")
    everywhere = later.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select("range", F.coalesce(F.lead("first").over(later), F.min("first").over(everywhere)).alias("after"))
    inside = F.lead("key").over(Window.partitionBy("range").orderBy("key"))
    return ranges.withColumn("next", inside).join(after, "range").select(
        "key", "n_chars", F.coalesce("next", "after").alias("next"))


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text, an edited copy of it, and compare both and the next document.

    The edited copy has its last quarter replaced by as much of the beginning of the next
    document in ascending order of ids. One row per input row. Null texts are empty; null
    ids come first; rows that share an id follow each other by text hash, and equal rows
    count as one in this order.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    # The cast lets the hash be null, as it may be in stored tables, so that joins meet as dealt.
    texts = texts.withColumn("key", key.cast(f"struct<doc_id: {texts.schema['doc_id'].dataType.simpleString()}, hash: long>"))
    order = _followers(texts.select("key", F.length("text").alias("n_chars")).distinct())
    # Dealt by key once; both joins read that shuffle.
    prints = with_fingerprint(texts, "text", "print").select("key", "text", "print").repartition("key")
    replaced = F.shiftright("n_chars", 2)
    following = (
        prints.withColumnRenamed("key", "next")
        .join(order, "next")
        .select("key", "n_chars", F.substring("text", F.lit(1), replaced).alias("head"), F.col("print").alias("next_print"))
        .dropDuplicates(["key"])
    )
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - replaced), "head").alias("edited")
    both = prints.join(following, "key").select("key", "n_chars", "print", "next_print", edited)
    return with_fingerprint(both, "edited", "edited_print").select(
        "key.doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
        containment(F.col("print"), F.col("next_print")).alias("within_next"),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited copies and following documents."""
    return compare_with_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))
