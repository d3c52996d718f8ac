"""Read-only validation and cataloging of delivery and output directories."""

from pyspark.sql import DataFrame, SparkSession

from doorplate.operators.catalog import release_catalog
from doorplate.operators.dumps import validate_dumps
from doorplate.plans.layout import OutputLayout
from doorplate.sources.csv_input import Dialect
from doorplate.sources.delivery import DUMP_KINDS, list_folder, read_delivery
from doorplate.sources.tables import literal_table, list_stored_releases


def validate_delivery(
    spark: SparkSession, input_dir: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Return each file's status and how many lines ingestion would accept, skip and reject."""
    return validate_dumps(*read_delivery(spark, input_dir, dialect))


def catalog_folders(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Build the release catalog from file names only. A missing directory is treated as empty."""
    layout = OutputLayout(output_dir)
    stored_ids = [
        list_stored_releases(spark, layout.table(kind.table)) for kind in DUMP_KINDS
    ]
    loaded = literal_table(
        spark, [(id_,) for ids in stored_ids for id_ in ids], "release_id string"
    )
    archives = list_folder(spark, layout.archives)
    dumps = list_folder(spark, input_dir)
    return release_catalog(archives, dumps, loaded)
