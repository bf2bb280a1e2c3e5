"""Schemas and readers for the jobs' input tables, stored as ``<folder>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The misspelling matches the column name in the senders' files.
DISTRIBUTOR_ID = "distibutor_id"
FILE_COLUMNS = (DISTRIBUTOR_ID, "state", "gender", "age", "salary")

# Rate columns: the business key, yearly levels, and monthly forward and backward trends.
RATE_KEY_COLUMNS = ("lob", "payer_type", "bt_cat", "mr_line_com_bt", "bench_year")
RATE_LEVELS = (
    "lm_acpt",
    "lm_aupt",
    "lm_ac",
    "lm_acpmpm",
    "wm_acpt",
    "wm_aupt",
    "wm_ac",
    "wm_acpmpm",
)
TREND_LEVELS = {
    "cptlm": "lm_acpt",
    "uptlm": "lm_aupt",
    "cptwm": "wm_acpt",
    "uptwm": "wm_aupt",
    "aclm": "lm_ac",
    "acwm": "wm_ac",
}
RATE_TRENDS = tuple(
    f"{direction}{trend}_trd" for trend in TREND_LEVELS for direction in "fb"
)
RATE_MEASURES = RATE_LEVELS + RATE_TRENDS
RATE_KEY = ("book_id", *RATE_KEY_COLUMNS)

# Maps each table of delivered files to the column that identifies the source file.
DELIVERED_TABLES = {
    "distributor_rows": "delivery_id",
    "rate_baseline": "book_id",
    "rate_candidate": "book_id",
}


def text_schema(*columns: str) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{column} string" for column in columns)


_RATE_SCHEMA = f"book_id bigint, {text_schema(*RATE_KEY_COLUMNS, *RATE_MEASURES)}"

# Timestamps are UTC and stored as timestamp_ntz, so results don't depend on the session time zone.
SCHEMAS = {
    "distributor_rows": (
        f"record_id bigint, delivery_id bigint, {text_schema(*FILE_COLUMNS)}, "
        "recorded_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "deliveries": (
        "delivery_id bigint, sender string, business_date date, received_at timestamp_ntz, "
        "declared_rows bigint, replaces_id bigint, verdict string"
    ),
    "distributor_registry": "distibutor_id string, valid_from date, valid_to date",
    "landed_lines": "file_id bigint, line_no bigint, line_text string",
    "feed_messages": "message_id bigint, arrived_at timestamp_ntz, body string",
    "run_requests": "request_id bigint, delivery_id bigint, requested_at timestamp_ntz, config string",
    "rate_baseline": _RATE_SCHEMA,
    "rate_candidate": _RATE_SCHEMA,
    "allowed_values": "list_name string, allowed_value string",
    "check_rules": (
        "rule_id bigint, table_name string, check_name string, severity string, kind string, "
        "column_name string, list_name string, low decimal(14,4), high decimal(14,4), "
        "where_column string, where_value string, min_percent int"
    ),
}


@dataclass(frozen=True)
class Tables:
    """Reads the tables in a directory. Each may be a single Parquet file or a directory of Parquet files."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table, applying its declared schema if it has one."""
        if name not in SCHEMAS:
            return self.as_stored(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for jobs that inspect its actual columns."""
        return self.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
