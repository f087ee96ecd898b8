"""Secrets in texts, scanned once per content and rule version.

Every version of every path is addressed by the digest of its content. The
ledger holds the findings per (blob, rule version); a run scans only blobs that
the ledger lacks, and findings are joined back to all paths that hold the blob.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.llm.common import read_table
from tabspark.session import work_dir

RULE_VERSION = 1
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Kind, pattern, and what a match must fulfil; sorted as findings are listed.
RULES = [
    ("assign", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 8),
    ("access", r"AKIA[A-Z0-9]{12,}", None),
    ("hex", r"[0-9a-f]{32,}", None),
]
SPAN = "struct<start:int,rule:int,end:int>"


def _matches(text: Column, rule: int) -> Column:
    """The rule's matches: each one's length, that of the text since the match before it, and whether it counts."""
    _, pattern, accept = RULES[rule]
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda gap, match: F.struct(
        F.lit(rule).alias("rule"), F.length(gap).alias("gap"), F.length(match).alias("length"),
        (accept(match) if accept else F.lit(True)).alias("good")))


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rule_version: int = RULE_VERSION) -> DataFrame:
    """New ledger rows (blob, rule_version, spans) for the contents of ``text`` that the ledger lacks.

    Null counts as the empty text. Blobs without findings are rows too, with
    no spans, so that they aren't scanned again. Places are running sums of
    lengths, so the time grows with a text's matches, not with their square.
    """
    blobs = versions.select(blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rule_version") == rule_version).select("blob"), "blob", "left_anti")
    once = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    met = once.select("blob", F.posexplode_outer(F.concat(*[_matches(F.col("text"), i) for i in range(len(RULES))])).alias(
        "at", "match")).select("blob", "at", "match.*")
    so_far = Window.partitionBy("blob", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int")
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "rule", "end")
    return met.withColumn("end", end).groupBy("blob").agg(
        F.array_sort(F.collect_list(F.when(F.col("good"), span))).alias("spans")).select(
        "blob", F.lit(rule_version).alias("rule_version"), "spans")


def findings_by_path(versions: DataFrame, ledger: DataFrame, rule_version: int = RULE_VERSION) -> DataFrame:
    """doc_id and spans of every row of ``versions``; repeated rows are listed each."""
    found = ledger.where((F.col("rule_version") == rule_version) & (F.size("spans") > 0)).select("blob", "spans")
    return versions.select("doc_id", blob_id(F.col("text")).alias("blob")).join(found, "blob", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in every document, by way of a ledger that starts empty."""
    docs = read_table(spark, tables_dir, "documents")
    path = f"{work_dir(spark)}/secret-ledger-{uuid.uuid4().hex}"
    scan_unseen(docs).write.parquet(path)
    names = F.array(*[F.lit(name) for name, _, _ in RULES])
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(
        ":", F.get(names, s["rule"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(rule: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rule"] == rule)).cast("long")

    counts = [count(i).alias(f"n_{name}") for i, (name, _, _) in enumerate(RULES)]
    return findings_by_path(docs, spark.read.parquet(path)).select(
        "doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
