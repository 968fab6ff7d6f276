"""What the corpus operators share: readers, row keys, intermediate tables, local bindings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.runtime import new_run_folder


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """`df` written to the shared working folder and read again.

    The written table cuts the lineage: a lost executor costs a reread, not a
    recomputation, and every later reader sees the same rows.
    """
    path = new_run_folder(df.sparkSession, f"corpus/{label}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> Column:
    """Identifies a document across scans by id and text; rows repeating both are one document."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def even_sample(df: DataFrame, key: str, most: int, distinct: bool = False) -> DataFrame:
    """At most `most` rows, the first by hash of `key`; all of them if there are no more.

    A first cut by hash leaves little more than that to sort, however many
    partitions there are. With `distinct`, rows of equal `key` count once, and
    only their hashes are shuffled to count them.
    """
    counted = df.select(F.xxhash64(key)).distinct() if distinct else df
    share = min(1.0, (1.2 * most + 100) / max(counted.count(), 1))
    drawn = F.pmod(F.xxhash64(key), F.lit(1 << 30))
    cut = df.where(drawn <= int(share * (1 << 30)))
    return (cut.dropDuplicates([key]) if distinct else cut).orderBy(drawn, key).limit(most)
