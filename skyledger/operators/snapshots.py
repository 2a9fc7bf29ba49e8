"""Monthly metadata snapshots: which stations exist, and what each of them measures."""

from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_size,
    col,
    concat,
    explode,
    get,
    lit,
    struct,
    when,
    zeroifnull,
)

from skyledger.functions.cells import (
    STRING_MARKER,
    cell_at,
    cell_comparison_key,
    cell_number,
    cell_text,
    cells_to_map,
)
from skyledger.functions.names import (
    CAPABILITY_PART,
    STATION_PART,
    snapshot_file_parts,
    has_date_suffix,
    has_kind_prefix,
)
from skyledger.functions.text import clean_wsi
from skyledger.operators.readings import select_rejects
from skyledger.operators.rows import (
    semi_join,
    first_per_key,
    anti_join,
    repartition_scan,
    union_all,
)
from skyledger.schemas import (
    ATTRIBUTES,
    DESCRIPTOR_COLUMNS,
    MEASUREMENT_TEXT_COLUMNS,
    FILE_ORDER,
    METADATA,
    NUMBER_ATTRIBUTES,
    RESOLUTIONS,
    TEXT_ATTRIBUTES,
)
from skyledger.scratch import materialize
from skyledger.sources.envelopes import explode_envelope_rows

# The cells of a capability row, in order.
CAPABILITY_CELLS = ("tag", "wsi", "abbreviation", "name", "unit", "height", "schedule")

_POSITION_COLUMNS = ("period", "file_name", *FILE_ORDER)


def extract_attributes(cells: Column) -> dict[str, Column]:
    """Extract the five station attributes from a header-to-token map; null if missing or of the wrong type."""
    return {
        **{name: cell_text(cells[header]) for name, header in TEXT_ATTRIBUTES.items()},
        **{
            name: cell_number(cells[header])
            for name, header in NUMBER_ATTRIBUTES.items()
        },
    }


def _station_cells() -> Column:
    """Map header names to a station row's tokens, excluding the WSI key."""
    header, cells = col("header"), col("cells")
    start = when(get(header, 0).isin(*ATTRIBUTES.values()), 1).otherwise(2)
    return cells_to_map(
        F.slice(header, start, array_size(header)),
        F.slice(cells, start, array_size(cells)),
    )


def _parse(files: DataFrame) -> DataFrame:
    """Parse station and capability files into typed rows, with a reject `reason` on corrupt files and malformed rows."""
    cells = col("cells")
    tokens = {
        name: cell_at(cells, index)
        for index, name in enumerate(CAPABILITY_CELLS, start=1)
    }
    is_station = col("part") == STATION_PART
    resolution_tokens = array_intersect(
        cells, lit([STRING_MARKER + tag for tag in RESOLUTIONS])
    )
    capability = struct(
        *(cell_text(tokens[name]).alias(name) for name in MEASUREMENT_TEXT_COLUMNS),
        cell_number(tokens["height"]).alias("height"),
        cell_comparison_key(tokens["tag"]).alias("tag"),
        cell_comparison_key(tokens["schedule"]).alias("schedule"),
        resolution_tokens.alias("resolution_tokens"),
    )
    is_capability = (
        (array_size(cells) == len(CAPABILITY_CELLS))
        & concat(
            *(cell_text(tokens[name]) for name in MEASUREMENT_TEXT_COLUMNS)
        ).isNotNull()
        & (cell_number(tokens["height"]).isNotNull() | tokens["height"].isNull())
    )
    wsi = when(is_station, cell_text(cell_at(cells, 1))).when(
        is_capability, cell_text(tokens["wsi"])
    )
    return explode_envelope_rows(files).select(
        *_POSITION_COLUMNS,
        "part",
        wsi.alias("spelled_wsi"),
        when(is_station, _station_cells()).alias("cells"),
        when(~is_station, capability).alias("capability"),
        when(col("pos").isNull(), col("damage"))
        .when(wsi.isNull(), "bad_shape")
        .alias("reason"),
    )


@dataclass(frozen=True)
class StationLists:
    """The station rows of parsed snapshot files.

    `periods` lists the complete months, oldest first. A month is complete if it has a readable station
    file and a readable capability file. Incomplete months are excluded unless a method states otherwise.
    """

    rows: DataFrame
    periods: tuple[str, ...]

    @classmethod
    def read(cls, files: DataFrame, period: str | None = None) -> Self:
        """Parse the snapshot files for one month, or all months, and materialize the result for reuse."""
        selected = files.filter(has_date_suffix(period)) if period else files
        snapshot_files = repartition_scan(selected, "file_id").withColumns(
            snapshot_file_parts("file_name")
        )
        rows = materialize(
            _parse(snapshot_files.filter(col("part").isNotNull())).filter(
                cls._is_kept()
            ),
            "snapshots",
        )
        readable = rows.filter(col("pos").isNotNull() | col("reason").isNull())
        part_counts = Counter(
            row.period for row in readable.select("period", "part").distinct().collect()
        )
        return cls(
            rows,
            tuple(sorted(month for month, count in part_counts.items() if count == 2)),
        )

    @classmethod
    def read_lists_only(cls, files: DataFrame) -> Self:
        """Parse only the station files, for callers that need just `station_rows`. `periods` is left empty."""
        station_files = repartition_scan(
            files.filter(has_kind_prefix(STATION_PART)), "file_id"
        ).withColumns(snapshot_file_parts("file_name"))
        return cls(
            materialize(
                _parse(station_files.filter(col("part").isNotNull())), "snapshots"
            ),
            (),
        )

    def period_number(self, period: Column) -> Column:
        """Return the 1-based index of a month among the complete months."""
        return array_position(self._period_list, period)

    def period_at(self, index: Column) -> Column:
        """Return the complete month at a 1-based index; null if out of range."""
        return get(self._period_list, index.cast("int") - 1)

    @cached_property
    def station_rows(self) -> DataFrame:
        """All station rows, including those of incomplete months, with `cells` keyed by header name."""
        return self._rows_of(STATION_PART).select(*_POSITION_COLUMNS, "wsi", "cells")

    @cached_property
    def stations(self) -> DataFrame:
        """The first station row per WSI and complete month, with its attributes."""
        rows = self.station_rows.filter(self._is_complete)
        return first_per_key(rows, ["wsi", "period"], FILE_ORDER).withColumns(
            extract_attributes(col("cells"))
        )

    @staticmethod
    def _is_kept() -> Column:
        """Keep all station rows, but only one row per capability file, which is enough to show it is readable."""
        return (col("part") == STATION_PART) | (zeroifnull("pos") == 0)

    def _rows_of(self, part: str) -> DataFrame:
        well_formed = (col("part") == part) & col("spelled_wsi").isNotNull()
        return self.rows.filter(well_formed).withColumn("wsi", clean_wsi("spelled_wsi"))

    @cached_property
    def _period_list(self) -> Column:
        return lit(list(self.periods)).cast("array<string>")

    @cached_property
    def _is_complete(self) -> Column:
        return col("period").isin(list(self.periods))


class Snapshots(StationLists):
    """The station rows and the capability rows of parsed snapshot files."""

    @cached_property
    def capabilities(self) -> DataFrame:
        """One row per capability row and resolution found in any of its cells. Duplicates are preserved."""
        return (
            self._rows_of(CAPABILITY_PART)
            .filter(self._is_complete)
            .select(
                *_POSITION_COLUMNS,
                "wsi",
                "spelled_wsi",
                *(
                    f"capability.{name}"
                    for name in (*DESCRIPTOR_COLUMNS, "tag", "schedule")
                ),
                explode("capability.resolution_tokens").alias("resolution"),
            )
            .withColumn("resolution", cell_text(col("resolution")))
        )

    @cached_property
    def listed_capabilities(self) -> DataFrame:
        """The capabilities whose WSI has a station row in the same month."""
        return semi_join(self.capabilities, self.station_rows, ["period", "wsi"])

    @cached_property
    def orphan_capabilities(self) -> DataFrame:
        """The capabilities whose WSI has no station row in the same month."""
        return anti_join(self.capabilities, self.station_rows, ["period", "wsi"])

    def rejects(self, *extra_rejects: DataFrame) -> DataFrame:
        """Return rejected files and rows with their reasons, including `extra_rejects` rows that have a reason."""
        unused_files = (
            self.rows.filter(~self._is_complete & col("reason").isNull())
            .select("file_id", "file_name")
            .withColumn("reason", lit("incomplete_period"))
        )
        orphans = self.orphan_capabilities.withColumn("reason", lit("unlisted_station"))
        combined = union_all(self.rows, unused_files, orphans, *extra_rejects)
        return select_rejects(combined.withColumn("origin", lit(METADATA)))

    @staticmethod
    def _is_kept() -> Column:
        return lit(True)
