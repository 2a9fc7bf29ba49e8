"""Tests for parsing downloaded files. The malformed bodies are synthetic test data."""

import pytest
from pyspark.sql.functions import lit

from skyledger.functions import clock
from skyledger.functions.names import has_date_suffix
from skyledger.functions.text import catalog_key
from skyledger.operators import readings
from skyledger.schemas import ARCHIVE, FEED
from skyledger.sources.envelopes import explode_envelope_cells
from skyledger.sources.tables import Tables
from tests.builders import (
    parse_utc,
    make_download,
    make_envelope,
    make_reading,
    collect_sorted,
    table,
)

FILE_NAME = "10m-0-1-0-A-202401.json"
MIXED_ROWS = [
    make_reading("2024-01-15 10:00", 1.5),
    make_reading("2024-01-15 10:10", 2.0, quality=0),
    make_reading("2024-01-15 10:20", 3),
    make_reading("2024-01-15 10:30", "4.5"),
    make_reading("2024-01-15 10:40", None),
    make_reading("2024-01-15 10:50", 5.5, quality=5.0),
    make_reading("2024-01-15 10:55", 6.5),
    make_reading("2024-01-15 11:00", 7.5),
    make_reading("2024-01-15 09:50", -0.5),
    make_reading("2024-01-15 10:00", 8e21, "H", quality=False),
    make_reading("2024-01-15 10:10", 81.0, "H", quality=None),
    make_reading("2024-01-15 10:20", 82.0, "H", quality="0"),
]


def parse_bodies(spark, *bodies):
    files = [
        (file_id, parse_utc("2024-02-10"), FILE_NAME, body)
        for file_id, body in enumerate(bodies)
    ]
    return readings.parse_rows(
        readings.parse_file_names(table(spark, "archive_files", files), ARCHIVE)
    )


@pytest.mark.parametrize(
    ("rule", "kept"),
    [
        (readings.is_checked, [0, 1, 6, 7, 8, 9]),
        (lambda: readings.is_checked("H"), [9]),
        (lambda: readings.is_checked("", accept_integers=True), [0, 1, 2, 6, 7, 8, 9]),
        (readings.is_admitted_hourly, [0, 1, 5, 9, 10, 11]),
    ],
)
def test_validation_rules_keep_expected_rows(spark, rule, kept):
    files_df = table(
        spark,
        "feed_files",
        [make_download(1, "10m-A-20240115.json", MIXED_ROWS, "2024-01-15 11:30")],
    )
    valid_df = readings.read_readings(readings.parse_file_names(files_df, FEED)).filter(
        rule()
    )
    assert [pos for (pos,) in collect_sorted(valid_df, "pos")] == kept


def test_rejects_bodies_that_are_not_a_single_valid_json_envelope(spark):
    valid_body = make_envelope([make_reading("2024-01-15 10:00")])
    malformed_bodies = {
        "no_body": [None, "", " \t\r\n"],
        "bad_json": [
            *(valid_body[:length] for length in range(1, len(valid_body), 3)),
            *(
                valid_body + suffix
                for suffix in ["x", "}", "]", "]}", valid_body, f",{valid_body}"]
            ),
            *(
                valid_body + suffix
                for suffix in [
                    '],"x":[1',
                    '],"x":[{}',
                    f',{valid_body}],"x":[1',
                    ',{"end_mark":true}],"x":[1',
                ]
            ),
            valid_body.replace('"', "'"),
            valid_body.replace("1.5", "01.5"),
            valid_body.replace("]]", "],]"),
            valid_body.replace('"T"', '"\\q"'),
        ],
        "no_envelope": [
            *("null", "5", '"text"', f"[{valid_body}]", '{"x": 1}'),
            *(
                make_envelope(None),
                make_envelope({}),
                valid_body.replace("data", "Data"),
            ),
        ],
    }
    reasons = [reason for reason, bodies in malformed_bodies.items() for _ in bodies]
    parsed_df = parse_bodies(
        spark, *(body for bodies in malformed_bodies.values() for body in bodies)
    )
    assert collect_sorted(parsed_df, "file_id", "pos", "reason") == [
        (file_id, None, reason) for file_id, reason in enumerate(reasons)
    ]


def test_parsing_preserves_string_values(spark):
    elements = ['"', '" ', "\\", '\\"', '\\\\" "', " lead", "trail ", "a,b", "[x]"]
    elements += ["°C ☂ 😀", "line\nbreak", "1.5", "null"]
    rows = [make_reading("2024-01-15 10:00", element=element) for element in elements]
    bodies = [
        make_envelope(rows),
        make_envelope(rows, ensure_ascii=False, indent=2),
        make_envelope([*rows, "not a row"]),
    ]
    actual = collect_sorted(
        parse_bodies(spark, *bodies).filter(readings.is_reading()),
        "file_id",
        "pos",
        "element",
    )
    assert [element for _, _, element in actual] == elements * 3


def test_invalid_file_name_yields_one_reject_regardless_of_row_count(spark):
    files_df = table(
        spark, "archive_files", [make_download(1, "10m-A-20240115.json", MIXED_ROWS)]
    )
    parsed_df = readings.parse_rows(readings.select_files(files_df, ARCHIVE, "10m"))
    assert collect_sorted(readings.select_rejects(parsed_df), "pos", "reason") == [
        (-1, "bad_name")
    ]


def test_plan_pushes_down_file_name_filters_and_does_not_reparse_json(
    spark, sample_tables, capsys
):
    archive_df = (
        Tables(spark, sample_tables)
        .read("archive_files")
        .filter(has_date_suffix("202412"))
    )
    parsed_df = readings.parse_rows(readings.select_files(archive_df, ARCHIVE, "10m"))
    readings.select_rejects(parsed_df).explain("formatted")
    parsed_df.filter(readings.is_reading() & readings.is_checked()).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "StringEndsWith(file_name,-202412.json), StringStartsWith(file_name,10m-)"
        in plan
    )
    assert not any(
        "from_json" in line
        for line in plan.splitlines()
        if line.startswith("Condition")
    )


def test_cells_are_truncated_to_shorter_of_header_and_row(spark):
    body = make_envelope([["x", 2, True, "surplus"], [None, {"k": 1}]], header="a, b,a")
    cells_df = explode_envelope_cells(
        table(spark, "metadata_files", [(1, parse_utc("2024-02-10"), "any", body)])
    )
    assert collect_sorted(cells_df.drop("file_id")) == [
        (0, " b", "number", None, 2.0),
        (0, "a", "boolean", "true", None),
        (1, " b", "nested", None, None),
        (1, "a", "null", None, None),
    ]


@pytest.mark.parametrize(
    ("as_of", "feed_date", "window_start", "period", "month_end"),
    [
        (
            "2024-02-15 11:30",
            "20240215",
            "2024-02-15 10:00",
            "202401",
            "2024-01-31T23:59:59Z",
        ),
        (
            "2024-03-01 00:30",
            "20240229",
            "2024-02-29 23:00",
            "202402",
            "2024-02-29T23:59:59Z",
        ),
        (
            "2024-03-31 23:30",
            "20240331",
            "2024-03-31 22:00",
            "202402",
            "2024-02-29T23:59:59Z",
        ),
        (
            "2025-01-01 00:30",
            "20241231",
            "2024-12-31 23:00",
            "202412",
            "2024-12-31T23:59:59Z",
        ),
    ],
)
def test_derives_dates_and_periods_from_run_timestamp(
    spark, as_of, feed_date, window_start, period, month_end
):
    run_ts = lit(parse_utc(as_of))
    month = clock.previous_month(run_ts)
    start, _ = clock.previous_hour_bounds(run_ts)
    columns = (
        clock.feed_date(run_ts),
        start,
        clock.period_of(month),
        clock.month_bounds(month)[1],
    )
    assert collect_sorted(spark.range(1).select(*columns).toDF(*"abcd")) == [
        (feed_date, parse_utc(window_start), period, month_end)
    ]
    assert clock.previous_period(parse_utc(as_of)) == period


def test_catalog_keys_ignore_case_accents_and_trailing_spaces_only(spark):
    expected_keys = {
        "Říčka  ": "ricka",
        " A b": " a b",
        "E\N{COMBINING ACUTE ACCENT}": "e",
    }
    expected_keys |= {"ΟΔΌΣ": "οδοσ", "m²": "m²", "a\t": "a\t"}
    actual = (
        spark.range(1)
        .select(*(catalog_key(lit(text)) for text in expected_keys))
        .first()
    )
    assert list(actual) == list(expected_keys.values())
