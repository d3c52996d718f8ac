"""Helpers for building small test tables and data directories."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorplate.settings import MAX_BROADCAST_BYTES, MAX_TASK_ROWS
from doorplate.sources.tables import TABLE_SCHEMAS, table_path

RELEASE = "20240101"
LOADED_AT = datetime(2024, 1, 2, 8, tzinfo=UTC)

# Force large-scale query plans on small tables: disable broadcast joins and split hot keys.
LARGE_SCALE_SETTINGS = {
    MAX_TASK_ROWS: "12",
    MAX_BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _build_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table, with defaults for missing ``row_ord``, ``release_id`` and ``loaded_at``."""
    defaults = {"release_id": RELEASE, "loaded_at": LOADED_AT}
    records = [
        {"row_ord": row_ord, **defaults, **row}
        for row_ord, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with a register table's schema. Omitted columns with no default are null."""
    return spark.createDataFrame(_build_arrow_table(table_name, rows))


def add_file(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append the rows to a table in ``data_dir`` as a new Parquet file."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(table_name, rows), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def make_coordinates(lon: float, lat: float) -> dict[str, str]:
    """Return the two coordinate columns for a position, formatted with decimal commas."""
    x, y = (f"{value:.7f}".replace(".", ",") for value in (lon, lat))
    return {"coord_x_comune": x, "coord_y_comune": y}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_visible_files(directory: Path) -> dict[str, int]:
    """Map the relative path of each non-hidden file under a directory to its modification time."""
    paths = (
        path.relative_to(directory) for path in directory.rglob("*") if path.is_file()
    )
    return {
        str(path): (directory / path).stat().st_mtime_ns
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }
