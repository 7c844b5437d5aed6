"""Jobs that ingest seed tables, landed files and landed messages into the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import SEED_SCHEMAS
from skyledger.session import create_scratch_folder
from skyledger.sources import ingest, landed_csv, seeds
from skyledger.sources.inputs import Inputs
from skyledger.warehouse.layout import Warehouse


def seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the four seed tables through CSV into a new warehouse and return their contents.

    Seeds are edited manually, so quotes, line breaks and surrounding whitespace must be preserved;
    only empty strings become null. Returns one row per seed table, id and column.
    """
    folder = create_scratch_folder(spark)
    warehouse = Warehouse.temporary(spark)
    seeds.export_seeds(spark, Inputs(spark, data_dir).select(*SEED_SCHEMAS), folder)
    seeds.load_seeds(warehouse, folder)
    return seeds.unpivot_seeds(
        {name: table.read() for name, table in warehouse.lists.items()}
    )


def landed_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid lines of landed CSV batches and reject the rest.

    Each file is parsed using its own header, which also specifies the units. Returns one row per
    accepted line, with its source file and line number. Rejected files and lines are written to
    `staging/rejected_lines` with a reason.
    """
    files_df = Inputs(spark, data_dir)["landed_files"]
    return ingest.ingest_files(Warehouse.temporary(spark), files_df).rows


def landed_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid landed JSON messages and reject the rest.

    A message needs numeric coordinates and a valid ISO timestamp; all other fields must be known
    `name:unit` keys. Returns one row per accepted `record_id`, deduplicating redeliveries. Rejected
    messages are written to `staging/rejected_records` with a reason.
    """
    records_df = Inputs(spark, data_dir)["landed_records"]
    return ingest.ingest_records(Warehouse.temporary(spark), records_df).rows


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit supplier files before loading them.

    Returns one row per file with its first header error and the offending column, its data line
    count, the number of lines with the wrong field count, and the earlier file that it exactly
    duplicates, if any.
    """
    return landed_csv.audit_files(Inputs(spark, data_dir)["landed_files"])
