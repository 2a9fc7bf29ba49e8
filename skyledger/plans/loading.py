"""The step that all loads share: unpack files, quarantine what is broken, and write the rest."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count_if, lit, when, xxhash64

from skyledger.errors import RejectedInputError
from skyledger.operators.points import LINEAGE, to_points
from skyledger.operators.readings import (
    WHOLE_FILE_POS,
    enrich_with_station,
    is_reading,
    parse_rows,
    select_rejects,
)
from skyledger.schemas import ARCHIVE, FEED, KIND_FOLDERS
from skyledger.scratch import cached
from skyledger.sinks.warehouse import Warehouse

# Every origin and kind that a named file can have.
_SOURCES = [
    (origin, kind) for origin in (ARCHIVE, FEED) for kind in (*KIND_FOLDERS, None)
]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """What a load did, as observed on the way by the jobs that did it.

    `admitted` counts the readings of known stations that passed the load's rule, repeats included. `outcomes`
    counts their keys as `inserted`, `replaced`, `unchanged` or `outdated`; a journal cannot tell, and leaves it empty.
    """

    load: str
    rejected_files: int
    rejected_rows: int
    admitted: int
    outcomes: dict[str, int]
    days: list[date]

    def __str__(self) -> str:
        counts = {
            "rejected files": self.rejected_files,
            "rejected rows": self.rejected_rows,
            "admitted": self.admitted,
        }
        counts |= {**self.outcomes, "days": len(self.days)}
        return f"Load {self.load}: " + ", ".join(
            f"{name} {count}" for name, count in counts.items()
        )


def load_name(job: str, files: DataFrame) -> str:
    """A name for the quarantine that a repeated load of the same files shares, and a load of other files does not."""
    (digest,) = (
        files.select("file_id", "file_name")
        .distinct()
        .agg(F.hex(bit_xor(xxhash64("*"))))
        .first()
    )
    return f"{job}-{digest or 'none'}"


def _quarantine_rejects(
    warehouse: Warehouse, load: str, rows: DataFrame
) -> tuple[int, int]:
    """Quarantine the rejects among parsed rows, and tell how many are whole files and how many single rows."""
    seen = Observation()
    is_file = col("pos") == WHOLE_FILE_POS
    counts = count_if(is_file).alias("files"), count_if(~is_file).alias("rows")
    warehouse.quarantine(load, select_rejects(rows).observe(seen, *counts))
    return seen.get["files"], seen.get["rows"]


def _source_index() -> Column:
    """The place of a named file's `origin` and `kind` among the `_SOURCES`."""
    matches = (
        (col("origin") == origin) & col("kind").eqNullSafe(kind)
        for origin, kind in _SOURCES
    )
    return coalesce(*(when(match, place) for place, match in enumerate(matches))).cast(
        "tinyint"
    )


def _with_source_names(rows: DataFrame) -> DataFrame:
    """Turn the number `source` into `origin` and `kind` again."""
    origin, kind = (
        lit(list(names))[col("source")] for names in zip(*_SOURCES, strict=True)
    )
    return rows.withColumns({"origin": origin, "kind": kind}).drop("source")


def load_files(
    warehouse: Warehouse,
    load: str,
    files: DataFrame,
    admit: Column,
    *,
    stations: DataFrame | None = None,
    replace_period: str | None = None,
    strict: bool = False,
) -> LoadReport:
    """Write the readings that pass `admit` as points, and report what became of them.

    `files` must be named, and each is parsed once. They carry their station's `field`, unless `stations`
    is given to look it up for the admitted readings, which moves less data if those are few.
    Rejects are quarantined under the name `load`, and with `strict` any reject stops the load before it
    writes a point. With `replace_period` the points replace that month instead of joining it.
    """
    rejected = col("reason").isNotNull()
    # The cache hashes and compares every text that it stores, so origin and kind go through it as one small number.
    parsed = parse_rows(files.withColumn("source", _source_index())).filter(
        rejected | (is_reading() & admit)
    )
    if stations:
        parsed = enrich_with_station(parsed, stations)
    lineage = [
        name for name in LINEAGE if name in parsed.drop("origin", "kind").columns
    ]
    rejected_name = when(rejected, col("file_name")).alias("file_name")
    with cached(
        parsed.select(
            "element",
            "field",
            "ts",
            "value",
            "source",
            *lineage,
            rejected_name,
            "reason",
        )
    ) as kept:
        rows = _with_source_names(kept)
        quarantined = _quarantine_rejects(warehouse, load, rows)
        if strict and any(quarantined):
            raise RejectedInputError(
                f"{load} quarantined {sum(quarantined)} files or rows"
            )
        points = to_points(rows.filter(~rejected))
        store = warehouse.points
        written = (
            store.replace_month(replace_period, points)
            if replace_period
            else store.upsert(points)
        )
    report = LoadReport(
        load, *quarantined, written.offered, written.outcomes, written.days
    )
    logger.info("%s", report)
    return report
