"""Secret scanning of versioned texts with an incremental ledger.

Every version of a text is addressed by the SHA-256 of its content. The ledger records
which (blob, rule version) pairs have been scanned and what they hold, so a blob that
reappears under another path, or in a later run, is never scanned again. Findings are
joined back to every path that ever held the blob. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.components import write_parquet
from stratus.session import new_work_dir


@dataclass(frozen=True)
class Rule:
    """A pattern, leftmost and without overlaps; its group `value` needs `least` characters."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1


#: Credential assignments, cloud access keys, long hexadecimal strings; then formats that
#: providers publish for their own tokens and key files.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("key_file", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("issued", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|[sr]k_live_[A-Za-z0-9]{16,}|xox[abprs]-[A-Za-z0-9-]{10,})"),
)
RULES_VERSION = 1
BASE_KINDS = ("assign", "access", "hex")
SPAN = "struct<start: int, rank: int, end: int, kind: string>"
SPANS = f"array<{SPAN}>"
CUT = "struct<after: int, start: int, kind: string>"
#: Items that are walked over before their results are put aside.
BLOCK_ITEMS = 64
LEDGER_SCHEMA = f"blob_id string, rules_version int, spans {SPANS}"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often it stands there."""
    return F.transform(F.array(value), use)[0]


def _walk(items: Column, step: Callable[[Column, Column], Column], item_type: str) -> Column:
    """Walk over an array with a position, `at`, and collect what each step puts `out`.

    `step` takes the position and an item and returns a struct of the next position and an
    array of results. Returns the last position and the results in blocks of items. A state
    is copied at each step, so one walk only notes where blocks start, and results are
    gathered within a block.
    """
    firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK_ITEMS))

    def one(state: Column, item: Column) -> Column:
        return _with(step(state["at"], item), lambda s: F.struct(s["at"].alias("at"), F.concat(state["out"], s["out"]).alias("out")))

    def pass_block(starts: Column, first: Column) -> Column:
        end = F.aggregate(F.slice(items, first, BLOCK_ITEMS), F.element_at(starts, -1), lambda at, item: step(at, item)["at"])
        return F.concat(starts, F.array(end))

    def results(starts: Column) -> Column:
        def block(first: Column, number: Column) -> Column:
            begin = F.struct(starts[number].alias("at"), F.array().cast(f"array<{item_type}>").alias("out"))
            return F.aggregate(F.slice(items, first, BLOCK_ITEMS), begin, one, lambda state: state["out"])

        return F.struct(F.element_at(starts, -1).alias("at"), F.transform(firsts, block).alias("out"))

    return _with(F.aggregate(firsts, F.array(F.lit(0)), pass_block), results)


def _spans(text: str, rule: Rule, rank: int) -> tuple[Column, Column]:
    """The rule's matches, and their spans counted in code points.

    Spans come from the lengths of the matches and of the text between them; texts
    without a match aren't split.
    """
    matches = F.regexp_extract_all(F.col(text), F.lit(rule.pattern), F.lit(0))
    found, values = F.col(f"_{rule.kind}"), F.regexp_extract_all(F.col(text), F.lit(rule.pattern), F.lit(rule.value))
    parts = F.arrays_zip(
        found.alias("match"), F.split(F.col(text), rule.pattern, -1).alias("gap"), (values if rule.value else found).alias("value")
    )
    # The text after the last match is a part without one.
    lengths = F.transform(
        F.filter(parts, lambda p: p["match"].isNotNull()),
        lambda p: F.struct(*[F.length(p[name]).alias(name) for name in ("gap", "match", "value")]),
    )

    def step(at: Column, p: Column) -> Column:
        end = at + p["gap"] + p["match"]
        span = F.struct((at + p["gap"]).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(p["value"] >= rule.least, F.array(span)).otherwise(F.array()).cast(SPANS).alias("out"))

    walked = F.flatten(_with(lengths, lambda items: _walk(items, step, SPAN))["out"])
    return matches, F.when(F.size(found) > 0, walked).otherwise(F.array().cast(SPANS))


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan (blob_id, content) rows: all spans of a blob by start, then by rule order."""
    columns = {rule.kind: _spans("content", rule, rank) for rank, rule in enumerate(rules)}
    matched = blobs.withColumns({f"_{kind}": matches for kind, (matches, _) in columns.items()})
    return matched.select("blob_id", F.array_sort(F.concat(*[spans for _, spans in columns.values()])).alias("spans"))


def scan_versions(
    versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, rules_version: int = RULES_VERSION
) -> DataFrame:
    """Bring the ledger at path `ledger` up to date and return each version's findings.

    `versions` has path and content; a null content is an empty one, paths may repeat or be
    null. Returns one row per input row: path, blob_id and spans (start and end in code
    points, end exclusive). Raise `rules_version` whenever the rules change.
    """
    spark = versions.sparkSession
    addressed = versions.select("path", F.coalesce("content", F.lit("")).alias("content")).withColumn(
        "blob_id", F.sha2("content", 256)
    )
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger) if _exists(spark, ledger) else None
    unseen = addressed.select("blob_id", "content")
    if known is not None:
        seen = known.where(F.col("rules_version") == rules_version).select("blob_id")
        unseen = unseen.join(seen, "blob_id", "left_anti")
    scanned = scan_blobs(unseen.dropDuplicates(["blob_id"]), rules)
    entries = scanned.select("blob_id", F.lit(rules_version).alias("rules_version"), "spans")
    write_parquet(entries, ledger, "append")
    findings = (
        spark.read.schema(LEDGER_SCHEMA)
        .parquet(ledger)
        .where((F.col("rules_version") == rules_version) & (F.size("spans") > 0))
        .dropDuplicates(["blob_id"])
        .select("blob_id", "spans")
    )
    return (
        addressed.select("path", "blob_id")
        .join(findings, "blob_id", "left")
        .select("path", "blob_id", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
    )


def redact(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, rules_version: int = RULES_VERSION) -> DataFrame:
    """Replace every secret in the text of `docs` by its kind in square brackets.

    All rows and columns stay; n_chars, where there is one, follows the new text. Spans that
    overlap are replaced as one, under the kind of the first.
    """
    versions = docs.select(F.lit(None).cast("string").alias("path"), F.col("text").alias("content"))
    found = scan_versions(versions, ledger, rules, rules_version).where(F.size("spans") > 0)
    found = found.dropDuplicates(["blob_id"])
    # The document stays one column, so that none of its own can clash with the findings.
    whole = docs.select(F.struct("*").alias("doc"))
    joined = whole.join(found, F.sha2(F.coalesce("doc.text", F.lit("")), 256) == F.col("blob_id"), "left")
    clean = F.when(F.col("spans").isNotNull(), _replaced(F.col("doc.text"), F.col("spans"))).otherwise(F.col("doc.text"))
    out = joined.select("doc", F.col("spans").isNotNull().alias("changed"), clean.alias("clean"))
    columns = {name: F.col("doc")[name] for name in docs.columns}
    columns["text"] = F.col("clean")
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(F.col("changed"), F.length("clean").cast(kind)).otherwise(columns["n_chars"])
    return out.select(*[column.alias(name) for name, column in columns.items()])


def _replaced(text: Column, spans: Column) -> Column:
    """The text with each run of overlapping spans replaced by the kind of the first.

    The text is cut into one piece per block of spans before it is cut at each of them, as
    finding a place in a text means reading it up to there.
    """

    def step(at: Column, span: Column) -> Column:
        cut = F.struct(at.alias("after"), span["start"].alias("start"), span["kind"].alias("kind"))
        return F.struct(
            F.greatest(at, span["end"]).alias("at"),
            F.when(span["start"] >= at, F.array(cut)).otherwise(F.array()).cast(f"array<{CUT}>").alias("out"),
        )

    def block(cuts: Column) -> Column:
        first, last = cuts[0]["after"], F.element_at(cuts, -1)["start"]
        piece = F.substring(text, first + 1, last - first)
        return _with(
            piece,
            lambda own: F.array_join(
                F.transform(
                    cuts,
                    lambda c: F.concat(
                        F.substring(own, c["after"] - first + 1, c["start"] - c["after"]), F.lit("["), c["kind"], F.lit("]")
                    ),
                ),
                "",
            ),
        )

    return _with(
        _walk(spans, step, CUT),
        lambda walked: F.concat(
            F.array_join(F.transform(F.filter(walked["out"], lambda cuts: F.size(cuts) > 0), block), ""),
            F.substring(text, walked["at"] + 1, F.length(text)),
        ),
    )


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document, each document being one version, from an empty ledger."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    versions = docs.select(F.col("doc_id").alias("path"), F.col("text").alias("content"))
    found = scan_versions(versions, new_work_dir(spark, "secret-ledger"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        F.col("path").alias("doc_id"),
        *[_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )
