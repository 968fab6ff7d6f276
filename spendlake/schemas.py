"""Fixed schemas for every layer of the purchase lake.

Every reader applies one of these instead of inferring: an empty partitioned
folder has no footer to infer from, and a drifting CSV header must never change
how fields bind.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Money types: gold keeps six decimals of exact sums, staging and the summary
# hold cents, as the summary table's DDL declares.
GOLD_MONEY = DecimalType(38, 6)
CENTS = DecimalType(18, 2)

# Column list of a purchase CSV, bound by position.
BRONZE_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "purchase_id",
    "purchase_date",
    "amount",
    "currency",
)

# The header a well-formed drop carries on line 1.
EXPECTED_HEADER = ",".join(BRONZE_COLUMNS)

BRONZE = StructType(
    [
        StructField("customer_id", IntegerType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("email", StringType()),
        StructField("purchase_id", IntegerType()),
        StructField("purchase_date", DateType()),
        StructField("amount", DoubleType()),
        StructField("currency", StringType()),
    ]
)

# Bronze read as text: every field a string, typed afterwards by our own rules.
BRONZE_TEXT = StructType([StructField(c, StringType()) for c in BRONZE_COLUMNS])

SILVER = StructType(
    BRONZE.fields
    + [
        StructField("amount_aud", DoubleType()),
        StructField("full_name", StringType()),
        StructField("ingestion_date", DateType()),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER.fields)

GOLD = StructType(
    [
        StructField("customer_id", IntegerType()),
        StructField("full_name", StringType()),
        StructField("email", StringType()),
        StructField("total_spent_aud", GOLD_MONEY),
        StructField("first_purchase_date", DateType()),
        StructField("last_purchase_date", DateType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
    ]
)
GOLD_COLUMNS = tuple(f.name for f in GOLD.fields)

STAGING = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("full_name", StringType()),
        StructField("email", StringType()),
        StructField("total_spent_aud", CENTS),
        StructField("first_purchase_date", DateType()),
        StructField("last_purchase_date", DateType()),
        StructField("load_date", TimestampType()),
    ]
)

SUMMARY = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("full_name", StringType()),
        StructField("email", StringType()),
        StructField("total_spent_aud", CENTS),
        StructField("first_purchase_date", DateType()),
        StructField("last_purchase_date", DateType()),
        StructField("updated_at", TimestampType()),
    ]
)

# The published summary with what only the next merge or check needs: whether a row
# has its name and e-mail from staging, where those of a drop come before them, and
# whether its total is missing because money cannot hold it.
NAMED_BY_STAGING = "named_by_staging"
UNFIT = "unfit"
SUMMARY_STORED = StructType(
    SUMMARY.fields + [StructField(NAMED_BY_STAGING, BooleanType()), StructField(UNFIT, BooleanType())]
)
SUMMARY_COLUMNS = tuple(f.name for f in SUMMARY.fields)

# Object-created notices, one row per notice (a notice may be delivered twice).
LANDED_FILES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("bucket", StringType()),
        StructField("object_key", StringType()),
        StructField("event_name", StringType()),
        StructField("event_time", TimestampType()),
    ]
)

# The text of each delivered object version, one row per line.
PURCHASE_LINES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

PARSED = StructType(
    [StructField("file_id", LongType()), StructField("line_no", IntegerType())]
    + BRONZE.fields
    + [StructField("malformed", BooleanType())]
)

TABLE_SCHEMAS = {
    "landed_files": LANDED_FILES,
    "purchase_lines": PURCHASE_LINES,
    "summary_snapshot": SUMMARY,
    "staging_rows": STAGING,
}
