"""Tests for the intermediate representation of readings between parsing and writing."""

import json
from itertools import product

from pyspark.sql.functions import col

from skyledger.functions.cells import STRING_MARKER, mark_strings
from skyledger.operators import readings
from skyledger.plans import loading
from skyledger.schemas import ARCHIVE, FEED
from skyledger.scratch import cached
from tests.builders import make_download, make_reading, collect_sorted, table


def test_origin_and_kind_are_stored_without_being_cached_as_strings(
    spark, warehouse, monkeypatch
):
    cached_dtypes = {}
    kinds = ("10m", "1h", "dly", "other")
    monkeypatch.setattr(
        loading, "cached", lambda df: cached_dtypes.update(df.dtypes) or cached(df)
    )

    def make_parsed_files(origin, date_suffix):
        files = [
            make_download(
                i, f"{kind}-A-{date_suffix}.json", [make_reading("2024-01-15 10:00")]
            )
            for i, kind in enumerate(kinds)
        ]
        return readings.parse_file_names(table(spark, "archive_files", files), origin)

    files_df = (
        make_parsed_files(ARCHIVE, "202401")
        .union(make_parsed_files(FEED, "20240115"))
        .withColumn("field", col("file_name"))
    )
    loading.load_files(warehouse, "mixed", files_df, readings.is_float())
    assert collect_sorted(warehouse.points.read(), "origin", "kind") == list(
        product((ARCHIVE, FEED), kinds[:3])
    )
    assert collect_sorted(warehouse.quarantined(), "origin", "reason") == [
        (ARCHIVE, "bad_name"),
        (FEED, "bad_name"),
    ]
    assert {name for name, dtype in cached_dtypes.items() if dtype == "string"} == {
        "element",
        "field",
        "file_name",
        "reason",
    }


def test_mark_strings_handles_mixed_escape_sequences(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product('\\"$é', repeat=length)
    ]
    bodies_df = spark.createDataFrame(
        [(json.dumps([text, 1.5, text]),) for text in texts], "body STRING"
    )
    marked = [
        json.loads(body)
        for (body,) in bodies_df.select(mark_strings(col("body"))).collect()
    ]
    assert marked == [
        [STRING_MARKER + text, 1.5, STRING_MARKER + text] for text in texts
    ]
