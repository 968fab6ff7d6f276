"""Object versions: one row per delivered file_id, its decoded key, day and status.

Notices are metadata (one row per object version), but a single key can still
hold many versions, so the current version of each key is found with a grouped
max over (event_time, file_id) -- a partial aggregate that combines map-side --
and joined back, instead of a window that would sort a hot key in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.keys import (
    DEFAULT_BRONZE_PREFIX,
    decode_key,
    is_csv_key,
    key_ingestion_date,
)

NOT_CSV = "not_csv"
BAD_PATH = "bad_path"
SUPERSEDED = "superseded"
CURRENT = "current"


def file_versions(notices: DataFrame, prefix: str = DEFAULT_BRONZE_PREFIX) -> DataFrame:
    """Collapse repeated notices to one row per file_id and classify each version.

    Columns: file_id, bucket, object_key (decoded), raw_key, event_name,
    event_time, notices, ingestion_date, is_csv, loadable, is_current, status.
    A version is loadable when its key ends in '.csv' and names a real day; the
    current version of a key has the latest event_time, then the largest file_id.
    """
    per_file = notices.groupBy("file_id").agg(
        F.any_value("bucket").alias("bucket"),
        F.any_value("object_key").alias("raw_key"),
        F.any_value("event_name").alias("event_name"),
        F.any_value("event_time").alias("event_time"),
        F.count(F.lit(1)).alias("notices"),
    )
    keyed = per_file.withColumn("object_key", decode_key(F.col("raw_key")))
    latest = keyed.groupBy("object_key").agg(
        F.max(F.struct("event_time", "file_id")).alias("latest")
    )
    is_current = (F.col("latest.event_time") == F.col("event_time")) & (
        F.col("latest.file_id") == F.col("file_id")
    )
    out = (
        keyed.join(latest, "object_key")
        .withColumn("is_current", is_current)
        .withColumn("ingestion_date", key_ingestion_date(F.col("object_key"), prefix))
        .withColumn("is_csv", is_csv_key(F.col("object_key")))
        .withColumn("loadable", F.col("is_csv") & F.col("ingestion_date").isNotNull())
        .withColumn(
            "status",
            F.when(~F.col("is_csv"), F.lit(NOT_CSV))
            .when(F.col("ingestion_date").isNull(), F.lit(BAD_PATH))
            .when(~F.col("is_current"), F.lit(SUPERSEDED))
            .otherwise(F.lit(CURRENT)),
        )
    )
    return out.select(
        "file_id",
        "bucket",
        "object_key",
        "raw_key",
        "event_name",
        "event_time",
        "notices",
        "ingestion_date",
        "is_csv",
        "loadable",
        "is_current",
        "status",
    )


def current_loadable(versions: DataFrame) -> DataFrame:
    """The versions whose lines are loaded: current and loadable."""
    return versions.where(F.col("status") == CURRENT)


def csv_versions(versions: DataFrame) -> DataFrame:
    """Every version whose key ends in '.csv', whatever its path or currency."""
    return versions.where(F.col("is_csv"))


def file_status(versions: DataFrame) -> DataFrame:
    """One row per file_id: decoded key, ingestion day, event time, status, notices."""
    return versions.select(
        "file_id", "object_key", "ingestion_date", "event_time", "status", "notices"
    )


def replayed_keys(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """Keys delivered as two or more versions, and whether all versions are identical.

    One pass over the replayed keys' lines: as (file_id, line_no) is unique, a
    key's k versions are identical exactly when every (line_no, line) pair of the
    key occurs in all k of them. Pairs are counted with a grouped count that
    combines map-side; keys whose versions hold no lines at all are identical.
    """
    multi = (
        versions.groupBy("object_key")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.max(F.struct("event_time", "file_id")).alias("latest"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "object_key",
            "versions",
            "first_event_time",
            "last_event_time",
            F.col("latest.file_id").alias("current_file_id"),
        )
    )
    members = versions.select("file_id", "object_key").join(
        multi.select("object_key"), "object_key", "left_semi"
    )
    pair_counts = (
        lines.join(members, "file_id")
        .groupBy("object_key", "line_no", "line")
        .agg(F.count(F.lit(1)).alias("holders"))
    )
    least = pair_counts.groupBy("object_key").agg(F.min("holders").alias("least_holders"))
    return multi.join(least, "object_key", "left").select(
        "object_key",
        "versions",
        "first_event_time",
        "last_event_time",
        "current_file_id",
        F.coalesce(F.col("least_holders") == F.col("versions"), F.lit(True)).alias("identical"),
    )


def correction_diff(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines (after line 1) the current version of a key added or removed.

    The current version is compared with the version just before it in
    (event_time, file_id) order, line texts as multisets. Both versions are
    found with grouped maxima, and per key only that one pair is compared, so the
    work is linear in their lines.
    """
    order = F.struct("event_time", "file_id")
    latest = versions.groupBy("object_key").agg(F.max(order).alias("top"))
    earlier = (
        versions.join(latest, "object_key")
        .where(F.struct("event_time", "file_id") < F.col("top"))
        .groupBy("object_key")
        .agg(F.max(order).alias("prev"), F.any_value("top").alias("top"))
    )
    pair = earlier.select(
        "object_key",
        F.explode(
            F.array(
                F.struct(F.col("top.file_id").alias("file_id"), F.lit(1).alias("sign")),
                F.struct(F.col("prev.file_id").alias("file_id"), F.lit(-1).alias("sign")),
            )
        ).alias("v"),
    ).select("object_key", "v.file_id", "v.sign")
    counted = (
        lines.where(F.col("line_no") > 1)
        .join(pair, "file_id")
        .groupBy("object_key", "line")
        .agg(F.sum("sign").alias("delta"))
        .where(F.col("delta") != 0)
    )
    return counted.select(
        "object_key",
        "line",
        F.when(F.col("delta") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(F.col("delta")).cast("bigint").alias("copies"),
    )


def late_versions(versions: DataFrame) -> DataFrame:
    """Current loadable versions that arrived after a drop for a later day.

    For each ingestion day the earliest arrival of any loadable version is
    computed; that table has one row per calendar day, so it is broadcast (after
    the size check) and matched against each current version by range.
    """
    loadable = versions.where(F.col("loadable"))
    first_arrival = loadable.groupBy(F.col("ingestion_date").alias("later_day")).agg(
        F.min("event_time").alias("first_arrival")
    )
    current = current_loadable(versions).select("file_id", "ingestion_date", "event_time")
    matched = current.join(
        first_arrival,
        (F.col("later_day") > F.col("ingestion_date"))
        & (F.col("first_arrival") < F.col("event_time")),
    )
    return matched.groupBy("file_id", "ingestion_date", "event_time").agg(
        F.count(F.lit(1)).alias("later_days")
    )

