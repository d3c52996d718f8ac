"""Load an ingested release into the tables read by batch and streaming queries."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from doorplate.errors import DeliveryError
from doorplate.functions.text import parse_integer
from doorplate.plans.layout import OutputLayout
from doorplate.sources.delivery import DUMP_KINDS
from doorplate.sources.tables import (
    TABLE_SCHEMAS,
    read_release,
    list_stored_releases,
    table_path,
    write_release,
)


def load_release(
    spark: SparkSession,
    release_id: str,
    output_dir: str,
    data_dir: str,
    loaded_at: datetime | None = None,
    replace: bool = False,
) -> None:
    """Load a release from ``output_dir`` into the address and street tables in ``data_dir``.

    Ingested tables mirror their dumps, whose schemas vary between releases. The loaded tables
    have a fixed schema, numeric ids and a ``loaded_at`` timestamp, which defaults to now.

    Reloading a release raises unless ``replace`` is set, because a stream would count its rows as
    new. If a run was interrupted between the two tables, only the missing one is loaded.
    """
    roots = {
        kind.table: OutputLayout(output_dir).table(kind.table) for kind in DUMP_KINDS
    }
    if any(
        release_id not in list_stored_releases(spark, root) for root in roots.values()
    ):
        raise DeliveryError(
            f"release {release_id} has not been ingested into {output_dir}"
        )
    if not replace:
        loaded = {
            name: list_stored_releases(spark, table_path(data_dir, name))
            for name in roots
        }
        roots = {
            name: root for name, root in roots.items() if release_id not in loaded[name]
        }
    if not roots:
        raise DeliveryError(f"release {release_id} is already loaded into {data_dir}")
    load_timestamp = F.lit(loaded_at or datetime.now(UTC))
    for name, root in roots.items():
        df = read_release(spark, root, release_id).withColumn(
            "loaded_at", load_timestamp
        )
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        conformed = df.select(
            *(_conform_column(df, field).alias(field.name) for field in schema)
        )
        write_release(conformed, table_path(data_dir, name), release_id)


def _conform_column(df: DataFrame, field: StructField) -> Column:
    """Return the column conformed to the target type, or a typed null if it is missing."""
    if field.name not in df.columns:
        return F.lit(None).cast(field.dataType)
    if field.dataType == LongType() and df.schema[field.name].dataType != LongType():
        return parse_integer(F.col(field.name))
    return F.col(field.name)
