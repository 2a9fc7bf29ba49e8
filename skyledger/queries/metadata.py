"""Document, dictionary and history queries over the monthly metadata snapshots."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import history
from skyledger.operators import documents
from skyledger.operators.snapshots import Snapshots, StationLists
from skyledger.plans.documents import export_merged_documents, export_monthly_documents
from skyledger.schemas import ATTRIBUTES
from skyledger.sinks.warehouse import Warehouse
from skyledger.sources.envelopes import explode_envelope_cells
from skyledger.sources.tables import Inputs, resolve_tables

_DOCUMENT_COLUMNS = ("wsi", *ATTRIBUTES, *documents.LIST_COLUMNS.values())


def _files(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    return resolve_tables(spark, data_dir).read("metadata_files")


def _read_snapshots(spark: SparkSession, data_dir: Inputs) -> Snapshots:
    return Snapshots.read(_files(spark, data_dir))


def _read_station_lists(spark: SparkSession, data_dir: Inputs) -> StationLists:
    return StationLists.read(_files(spark, data_dir))


def read_header_table(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Parse metadata files of any layout using their own headers, returning one row per cell."""
    return explode_envelope_cells(_files(spark, data_dir))


def snapshot_documents(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Write one document per month and station, listing its measurements at each resolution."""
    return export_monthly_documents(
        Warehouse.scratch(spark), _files(spark, data_dir)
    ).select("period", *_DOCUMENT_COLUMNS)


def metadata_merge(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Write one document per station, with its latest attributes and its measurements from all snapshots."""
    return export_merged_documents(
        Warehouse.scratch(spark), _files(spark, data_dir)
    ).select(*_DOCUMENT_COLUMNS)


def measurement_dictionary(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """List the distinct descriptors per resolution, for each month and for the whole history."""
    return documents.numbered_dictionaries(_read_snapshots(spark, data_dir))


def strict_order_capabilities(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Report which capabilities an order-dependent parse of the files retains, to reveal what it drops."""
    return documents.last_contiguous_runs(_read_snapshots(spark, data_dir))


def orphan_capabilities(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Find capabilities that reference a station missing from the same month's station list."""
    return history.orphan_summary(_read_snapshots(spark, data_dir))


def station_history(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return every version of each station's attributes, with the months in which it was valid."""
    return history.station_versions(_read_station_lists(spark, data_dir))


def capability_changes(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """List the sensors added, removed or modified at each station between consecutive snapshots."""
    return history.sensor_changes(_read_snapshots(spark, data_dir))


def station_lineage(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Group stations linked by a shared or reassigned gh_id, since the store mixes their series."""
    return history.lineages(StationLists.read_lists_only(_files(spark, data_dir)))


def points_with_station_as_of(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Join each point to the station assigned to its field as of the point's timestamp."""
    return history.with_station_as_of(
        resolve_tables(spark, data_dir).read("stored_points"),
        _read_station_lists(spark, data_dir),
    )
