"""Column expressions over object keys: decoding, suffix test and the day in the path.

All are built-in Spark expressions, so they run inside whole-stage codegen and
push no Python into the scan.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.functions.dates import real_date

# Keys of purchase drops start with this prefix, then year/month/day folders.
DEFAULT_BRONZE_PREFIX = "datalake/bronze/"

# The part of a path that names its store: hdfs://host:port, s3a://bucket, file:.
_STORE = "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def decode_key(key: Column) -> Column:
    """Decode a notice's URL-encoded key: '+' is a space, then %XX escapes.

    A key whose escapes cannot be decoded is kept as written.
    """
    return F.coalesce(F.try_url_decode(key), key)


def is_csv_key(decoded_key: Column) -> Column:
    """True when the decoded key ends in lower-case '.csv' (case counts)."""
    return F.coalesce(decoded_key.endswith(".csv"), F.lit(False))


def key_ingestion_date(decoded_key: Column, prefix: str = DEFAULT_BRONZE_PREFIX) -> Column:
    """The ingestion day named by the three folders after the bronze prefix.

    Leading zeros are optional; sub-folders below the day are allowed. NULL when
    the folders are missing or do not name a real date (2024/02/30, 2024/13/1).
    """
    pattern = "^" + _regex_escape(prefix) + r"([0-9]{1,9})/([0-9]{1,9})/([0-9]{1,9})/."
    parts = [F.regexp_extract(decoded_key, pattern, i) for i in (1, 2, 3)]
    matched = decoded_key.rlike(pattern)
    y, m, d = (F.when(matched, p.cast("int")) for p in parts)
    return real_date(y, m, d)


def relative_path(file_path: Column, root: str) -> Column:
    """A file's decoded path below the folder `root`; the store may be named in either or both.

    `_metadata.file_path` is URL-style: a space shows as %20 but a '+' stays
    literal, so '+' is escaped before decoding.
    """
    decoded = F.coalesce(F.try_url_decode(F.regexp_replace(file_path, r"\+", "%2B")), file_path)
    below = _regex_escape(re.sub(_STORE, "", root).rstrip("/") + "/") + "(.*)$"
    return F.regexp_extract(F.regexp_replace(decoded, _STORE, ""), below, 1)


def path_ingestion_date(file_path: Column, root: str) -> Column:
    """Ingestion day of a bronze file from its full path under a bronze root."""
    return key_ingestion_date(relative_path(file_path, root), "")


def _regex_escape(text: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)
