"""Helpers for building small input tables by hand. All stations, readings and URLs are synthetic."""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.tables import TABLE_SCHEMAS

BASE_URL = "https://weather.example/"
STATION_HEADER = "WSI,GH_ID,FULL_NAME,GEOGR1,GEOGR2,ELEVATION"

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_envelope(
    rows: list, header="station,element,time,value,flag,quality", **json_options
) -> str:
    return json.dumps(
        {"data": {"data": {"header": header, "values": rows}}}, **json_options
    )


def make_reading(time: str, value=1.5, element="T", quality=0.0) -> list:
    return [
        "ignored",
        element,
        f"{parse_utc(time):%Y-%m-%dT%H:%M:%SZ}",
        value,
        None,
        quality,
    ]


def make_download(
    file_id: int, name: str, rows: list, fetched_at="2025-01-15 08:00"
) -> tuple:
    return file_id, parse_utc(fetched_at), name, make_envelope(rows)


def make_station(station_id: int, wsi: str, x=14.5, y=50.0, elevation=300.0) -> tuple:
    """Build a catalog station row whose gh_id is its WSI prefixed with G."""
    return station_id, wsi, f"G{wsi}", f"Station {wsi}", x, y, elevation


def make_snapshot_station(wsi: str, name: str | None = None, elevation=300.0) -> list:
    """Build a snapshot station row that matches `make_station`."""
    return [wsi, f"G{wsi}", name or f"Station {wsi}", 14.5, 50.0, elevation]


def make_capability(
    wsi: str, abbreviation: str, name="Quantity", unit="u", height=2.0, tag="10M"
) -> list:
    return [tag, wsi, abbreviation, name, unit, height, "all day"]


def make_snapshot(
    period: str, stations: list, capabilities: list, header=STATION_HEADER
) -> list[tuple]:
    fetched_at = parse_utc("2025-01-15 02:30")
    return [
        (
            int(period) * 10 + 1,
            fetched_at,
            f"meta1-{period}.json",
            make_envelope(stations, header),
        ),
        (
            int(period) * 10 + 2,
            fetched_at,
            f"meta2-{period}.json",
            make_envelope(capabilities),
        ),
    ]


def page(folder: str, fetched_at: str, *names: str, status=200) -> tuple:
    return (
        BASE_URL + folder,
        parse_utc(fetched_at),
        status,
        "\n".join(f'<a href="{name}">{name}</a>' for name in ("../", *names)),
    )


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    columns = [column.split() for column in TABLE_SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all input tables to `folder`. Tables that are not specified are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_rows(folder: Path, name: str, rows: list[tuple]) -> None:
    """Atomically add a file to a streaming source table by writing it under a hidden name, then renaming it."""
    temp_path = folder / f"{name}.parquet" / f"_{uuid.uuid4().hex}.parquet"
    temp_path.parent.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), temp_path)
    temp_path.rename(temp_path.with_name(temp_path.name.removeprefix("_")))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC and nulls first."""
    records = df.select(*columns or df.columns).toArrow().to_pylist()
    return sorted(
        (tuple(record.values()) for record in records),
        key=lambda row: [(v is not None, v) for v in row],
    )


def list_data_files(folder: str) -> set[Path]:
    """List a table's data files. Spark gives each file it writes a new name, so rewrites show up as new paths."""
    return set(Path(folder).rglob("*.parquet"))


def get_plan_node_columns(rows: DataFrame, step: str) -> set[str]:
    """Return the input column names of all physical plan nodes whose name ends in `step`."""
    plan = rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )
    return set(re.findall(r"(\w+)#", " ".join(re.findall(rf"{step}\nInput .*", plan))))


def get_shuffled_columns(rows: DataFrame) -> set[str]:
    """Return the input column names of all Exchange nodes in the physical plan."""
    return get_plan_node_columns(rows, "Exchange")


@contextmanager
def override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a session config value for the duration of the block, then unset it."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def inject_failure(
    owner: object, step: str, when: Callable[..., bool] = lambda *_, **__: True
) -> Iterator[None]:
    """Patch `step` on `owner` to raise if its arguments satisfy `when`, and assert that the block raises that error."""
    original = getattr(owner, step)

    def maybe_fail(*args, **kwargs):
        if when(*args, **kwargs):
            raise OSError("stopped for the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(owner, step, maybe_fail)
        yield
