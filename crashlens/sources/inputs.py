"""Input tables of the crash-reporting service, each stored as a Parquet file or folder named `NAME.parquet`."""

from collections.abc import Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crashlens.sources.upkeep import PendingRowMoves

SCHEMAS = {
    "reports": """
        report_id bigint, uuid string, date_processed timestamp, started_datetime timestamp,
        completed_datetime timestamp, product string, version string, build string, success boolean,
        processor_notes string, build_date timestamp, release_channel string, client_crash_date timestamp,
        uptime bigint, install_age bigint, last_crash bigint, signature string, reason string, address string,
        os_name string, os_version string, cpu_name string, cpu_info string, url string, email string, user_id string,
        user_comments string, app_notes string, distributor string, distributor_version string,
        topmost_filenames string, flash_version string, truncated boolean, addons_checked boolean, hangid string,
        process_type string, plugin_filename string, plugin_name string, plugin_version string,
        addons array<struct<addon_id: string, addon_version: string>>, dump string""",
    "raw_crashes": "receipt_id bigint, uuid string, store string, received_at timestamp, meta_json string, dump binary",
    "stack_dumps": "uuid string, exit_code int, stack_text string",
    "processed_files": "file_path string, body binary",
    "processor_jobs": """
        job_id bigint, uuid string, processor_id bigint, priority int, queued_at timestamp, started_at timestamp,
        completed_at timestamp, success boolean, message string""",
    "raw_adu": """
        adu_date date, product_name string, product_version string, build string, build_channel string,
        product_os_platform string, product_os_version string, adu_count int""",
    "bug_feed": """
        bug_id bigint, fetched_at timestamp, bug_status string, resolution string, short_desc string,
        cf_crash_signature string""",
    "build_files": "run_id bigint, fetched_at timestamp, file_path string, body string",
    "email_contacts": """
        contact_id bigint, email string, subscribe_token string, subscribe_status boolean, ooid string,
        crash_date timestamp,
        campaigns array<struct<campaign_id: bigint, product: string, signature: string, status: string>>""",
    "subscription_visits": "visit_id bigint, visited_at timestamp, token string, status string",
    "product_versions": """
        product_version_id bigint, origin string, product_name string, version_string string, release_version string,
        beta_number int, build_type string, branch string, start_date date, end_date date, featured boolean,
        ignored boolean, throttle decimal(5,2), builds array<struct<build_id: bigint, platform: string>>""",
    "top_sites": "site_domain string, site_rank int, last_updated timestamp",
    "lookups": "kind string, entry string, title string, url string, entry_version string",
}


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def create_string_df(
    spark: SparkSession, name: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame from a sequence of strings."""
    return spark.createDataFrame(
        pyarrow.table({name: pyarrow.array(values, pyarrow.string())})
    )


class InputTables:
    """Exposes the input tables in a folder as attributes, such as `InputTables(spark, folder).reports`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"{name} is not an input table")
        df = self.laid_out(name)
        # Keep `report_date`, since nearly every job uses it for partition pruning.
        return df.drop(
            *(
                set(df.columns)
                - {*StructType.fromDDL(SCHEMAS[name]).names, "report_date"}
            )
        )

    def laid_out(self, name: str) -> DataFrame:
        """Read a table with its partition columns, which allow partition pruning."""
        df = self.spark.read.schema(SCHEMAS[name]).parquet(
            table_path(self.folder, name)
        )
        return PendingRowMoves(self.spark, self.folder, name).laid_over(df)

    def as_written(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for making exact copies."""
        return self.spark.read.parquet(table_path(self.folder, name))
