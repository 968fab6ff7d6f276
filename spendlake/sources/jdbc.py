"""Reading relational tables over JDBC, in parallel key ranges."""

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
    properties: dict | None = None,
) -> DataFrame:
    """Read `table`; with `key` and its bounds, in `partitions` parallel key ranges.

    Credentials and driver class come in `properties`.
    """
    props = dict(properties or {})
    if key is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=props,
    )


def read_table_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read `table` in `partitions` key ranges spanning the key's actual bounds."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props
    ).first()
    if bounds is None or bounds.lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return read_table(spark, url, table, key, int(bounds.lo), int(bounds.hi) + 1, partitions, props)
