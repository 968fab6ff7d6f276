"""Finds secrets in every version of every text, scanning each distinct text once.

Texts are addressed by their SHA-256. A ledger, partitioned by rule version,
records which texts have been scanned and what was found; a run scans only
texts that the ledger lacks under the current rules, adds them, and joins the
findings back to every row that holds the text. A later run over a grown
history therefore reads old texts only to address them.

Null texts count as empty and hold nothing. Repeated rows each get their
findings. An empty table gives an empty result. Other columns are ignored.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import read_documents, saved
from spendlake.runtime import new_run_folder

# Change the version with any rule; texts are then scanned anew.
RULE_VERSION = "2024-2"

# Kind -> (pattern, group that must be long enough, its least length, texts that any match has one of).
RULES = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I),
        2,
        12,
        ("passw", "secret", "token", "api"),
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18, ("akia",)),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16, ()),
    "private_key": (re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"), 0, 1, ("private key-----",)),
    "web_token": (re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 0, 1, ("eyj",)),
    "host_token": (re.compile(r"(?:gh[pousr]_|glpat-|xox[abprs]-)[A-Za-z0-9_-]+"), 0, 20, ("gh", "glpat-", "xox")),
}
BASE_KINDS = ("assign", "access", "hex")

_HEX_RUNS = bytes(104 if chr(c) in "0123456789abcdef" else 32 for c in range(256))

FINDINGS = "array<struct<start: int, place: int, kind: string, stop: int>>"


def findings(text: str) -> list[tuple[int, int, str, int]]:
    """(start, rank of the kind, kind, end) of each secret, in code points, in order."""
    lower, out = text.lower(), []
    for place, (kind, (pattern, group, least, signs)) in enumerate(RULES.items()):
        if kind == "hex":
            possible = b"h" * least in text.encode("utf-8", "replace").translate(_HEX_RUNS)
        else:
            possible = any(s in lower for s in signs)
        if possible:
            out += [(m.start(), place, kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(out)


def scan_texts(blobs: DataFrame) -> DataFrame:
    """(address, found) for distinct texts (address, text)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("place", pa.int32()), ("kind", pa.string()), ("stop", pa.int32())]))
        for b in batches:
            found = [[dict(zip(("start", "place", "kind", "stop"), f)) for f in findings(t.as_py())] for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, kind)], ["address", "found"])

    return blobs.mapInArrow(scan, f"address binary, found {FINDINGS}")


def read_ledger(spark: SparkSession, ledger: str, version: str) -> DataFrame:
    """What the ledger knows under one rule version."""
    schema = f"address binary, found {FINDINGS}"
    try:
        return spark.read.schema(schema).parquet(f"{ledger}/rules={version}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_history(docs: DataFrame, ledger: str, version: str = RULE_VERSION, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id and findings, after scanning the texts that `ledger` lacks."""
    spark, text = docs.sparkSession, F.coalesce(text_col, F.lit(""))
    addressed = docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("address"), text.alias("text"))
    paths = saved(addressed.select("id", "address"), "addresses")
    unseen = addressed.select("address", "text").join(read_ledger(spark, ledger, version), "address", "left_anti")
    scan_texts(unseen.dropDuplicates(["address"])).write.mode("append").parquet(f"{ledger}/rules={version}")
    # A run that was repeated after a failure may have added a text twice.
    known = read_ledger(spark, ledger, version).where(F.size("found") > 0).dropDuplicates(["address"])
    none = F.array().cast(FINDINGS)
    return paths.join(known, "address", "left").select(F.col("id").alias(id_col), F.coalesce("found", none).alias("found"))


def _joined(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f.kind, f.start, f.stop)), ",")


def secret_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the basic kinds."""
    found = scan_history(read_documents(spark, folder), new_run_folder(spark, "corpus/secret-ledger"))
    count = lambda kind: F.size(F.filter("found", lambda f: f.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda f: f.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))
