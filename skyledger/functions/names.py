"""Naming conventions for the files and folders published by the weather service."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
    substring_index,
)

from skyledger.schemas import KIND_FOLDERS

MONTH_STAMP = r"\d{6}"
DAY_STAMP = r"\d{8}"
ANY_STAMP = f"{MONTH_STAMP}|{DAY_STAMP}"

# A monthly snapshot has two files: one lists the stations, the other what they measure.
STATION_PART = "meta1"
CAPABILITY_PART = "meta2"

FEED_FOLDER = "now/"


def _extract_groups(
    text: Column | str, pattern: str, *group_names: str
) -> dict[str, Column]:
    return {
        name: get(regexp_extract_all(text, lit(pattern), group_index), 0)
        for group_index, name in enumerate(group_names, start=1)
    }


def data_file_parts(
    file_name: Column | str, stamp_pattern: str = ANY_STAMP
) -> dict[str, Column]:
    """Extract `kind`, `wsi` and `stamp` from `{kind}-{wsi}-{stamp}.json`; all null if the name does not match."""
    pattern = rf"(?s)^({'|'.join(KIND_FOLDERS)})-(.+)-({stamp_pattern})\.json\z"
    return _extract_groups(file_name, pattern, "kind", "wsi", "stamp")


def snapshot_file_parts(file_name: Column | str) -> dict[str, Column]:
    """Extract `part` and `period` from a snapshot file name; both null if the name does not match."""
    pattern = rf"^({STATION_PART}|{CAPABILITY_PART})-({MONTH_STAMP})\.json\z"
    return _extract_groups(file_name, pattern, "part", "period")


def has_kind_prefix(*kinds: str) -> Column:
    """Check whether `file_name` is prefixed with one of `kinds`. Supports Parquet predicate pushdown."""
    return reduce(or_, (col("file_name").startswith(f"{kind}-") for kind in kinds))


def has_date_suffix(stamp: Column | str) -> Column:
    """Check whether `file_name` ends with the given month or day. Supports Parquet predicate pushdown."""
    return col("file_name").endswith(concat(lit("-"), lit(stamp), lit(".json")))


def base_name(url: Column | str) -> Column:
    """Return the last path segment of a URL, or the whole string if it has no slash."""
    return substring_index(url, "/", -1)


def data_folder(kind: str, period: str) -> str:
    """Return the folder for a month's data files. The path omits the year, so it is reused annually."""
    return f"data/{KIND_FOLDERS[kind]}/{period[4:]}/"


def metadata_folder(period: str) -> str:
    """Return the folder for a month's metadata snapshot."""
    return f"metadata/{period[4:]}/"
