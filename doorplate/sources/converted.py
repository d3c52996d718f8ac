"""Read dumps that were converted to Parquet externally and retain their original names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.errors import DeliveryError
from doorplate.functions.release_ids import (
    ADDRESS_TABLE,
    STREET_TABLE,
    require_release_id,
)
from doorplate.sources.delivery import ADDRESSES, STREETS
from doorplate.sources.filesystem import FileSystem


def read_converted(
    spark: SparkSession, folder: str, release_id: str
) -> list[DataFrame]:
    """Read a release's streets and addresses, with file order and required columns as strings."""
    require_release_id(release_id)
    row_ord = F.struct("_metadata.file_path", "_metadata.row_index").alias("row_ord")
    tables = []
    for release_file, kind in ((STREET_TABLE, STREETS), (ADDRESS_TABLE, ADDRESSES)):
        path = f"{folder}/{release_file.name(release_id)}"
        if not FileSystem(spark, path).exists(path):
            raise DeliveryError(f"{path} is missing")
        columns = [
            F.col(name).cast("string").alias(name.lower()) for name in kind.required
        ]
        df = spark.read.parquet(path)
        tables.append(
            df.select(row_ord, F.lit(release_id).alias("release_id"), *columns)
        )
    return tables
