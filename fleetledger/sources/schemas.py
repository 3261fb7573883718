"""Schemas of all input tables, with columns in storage order."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.amounts import TOTAL_TYPE
from fleetledger.functions.expressions import derive

Columns = dict[str, str]

MONEY = "decimal(18,3)"
TIME = "timestamp_ntz"


def _columns_of_type(dtype: str, names: str) -> Columns:
    return dict.fromkeys(names.split(), dtype)


# The eleven cost buckets. A line's tag is the bucket's name in upper case.
BUCKETS = ("bo", "dt", "ad", "hb", "fi", "fp", "mc2", "mt", "lt", "md", "ic")
BUCKET_CODES = tuple(bucket.upper() for bucket in BUCKETS)
# The buckets included in a vehicle's total cost.
COST_BUCKETS = ("bo", "ad", "dt", "mc2", "fp", "fi", "hb")
HEADER_AMOUNTS = (
    "dealer_invoice_amt",
    "service_vehicle_tax_amt",
    "fact_invoice_rebate_amt",
)
ENCODED_AMOUNTS = (
    *(f"frm_{name}" for name in HEADER_AMOUNTS + BUCKETS),
    "sum_of_amounts",
    "format_zero",
)

_USER_AUDIT = {
    "creation_date": TIME,
    "created_by": "string",
    "last_update_date": TIME,
    "last_updated_by": "string",
}
STAGING_AUDIT = {
    "creation_date": TIME,
    "created_by": "bigint",
    "last_update_date": TIME,
    **_columns_of_type("bigint", "last_updated_by last_update_login"),
}

FEED_RUNS = {
    "run_id": "bigint",
    **_columns_of_type("string", "file_name object_number invoked_by"),
    "received_at": TIME,
}

LOOKUP_VALUES = _columns_of_type("string", "lookup_type lookup_code meaning")

VEHICLE_FEED = {"record_id": "bigint", "run_id": "bigint", "vehicle_record": "string"}

VEHICLE_MASTER = {
    "run_id": "bigint",
    **_columns_of_type(
        "string", "country unit license vin model_yr veh_desc model mileage"
    ),
    **_columns_of_type("string", "cv_indicator area_num type_code safety_recall"),
    "delivery_date": "date",
    **_columns_of_type("string", "mdl_code rte_cls engine_size status_code"),
    "service_date": "date",
    **_columns_of_type(
        "string", "file_name object_number org_id record_status data_retention_flag"
    ),
    **_USER_AUDIT,
}

VALUE_CHANGES = {
    "batch_id": "bigint",
    **_columns_of_type(
        "string", "vs_value country action status err_message created_by"
    ),
    "creation_date": TIME,
    "last_updated_by": "string",
    "last_update_date": TIME,
}

RETENTION_LIST = _columns_of_type("string", "unit license")

INVOICE_HEADERS = {
    "invoice_id": "bigint",
    **_columns_of_type("string", "inv_type payment"),
    **_columns_of_type("bigint", "po_header_id org_id"),
    **_columns_of_type("string", "org_name vin invoice_number"),
    **dict.fromkeys(HEADER_AMOUNTS, MONEY),
    **_columns_of_type("string", "invoice_date plate_number"),
    "vendor_id": "bigint",
    **_columns_of_type(
        "string",
        "segment1 vendor_name vendor_site_code wfapproval_status check_date region",
    ),
    **_columns_of_type(
        "string", "attribute1 attribute2 attribute3 attribute4 attribute5"
    ),
    **STAGING_AUDIT,
    "run_id": "string",
}

# Invoice line columns excluding staging audit metadata. Rows that match on all of these are duplicates.
LINE_BUSINESS_COLUMNS = {
    **_columns_of_type("bigint", "invoice_id ccid"),
    **_columns_of_type(MONEY, "amount discount"),
    **_columns_of_type("string", "inv_line_type conv_po_num"),
    "org_id": "bigint",
    "line_type": "string",
    "po_distribution_id": "bigint",
    "line_number": "int",
    **_columns_of_type("string", "segment5 segment6 segment1"),
    "po_header_id": "bigint",
    **_columns_of_type(
        "string", "po_segment1 cancel_flag interface_source_code lookup_code tag"
    ),
}

INVOICE_LINES = {**LINE_BUSINESS_COLUMNS, **STAGING_AUDIT, "run_id": "string"}

EXTRACT_STATE = {
    "invoice_id": "bigint",
    **_columns_of_type("string", "invoice_number invoice_date"),
    "dealer_invoice_amt": MONEY,
    **_columns_of_type("string", "inv_type payment_flag"),
    "vendor_id": "bigint",
    **_columns_of_type("string", "vendor_number vendor_name vendor_site_code"),
    **_columns_of_type("bigint", "po_header_id org_id"),
    **_columns_of_type(
        "string",
        "organization vin plate_number region sent_status inv_status_code po_number area_number",
    ),
    **dict.fromkeys(BUCKETS, MONEY),
    **_columns_of_type("string", "payment_date error_flag error_desc run_id"),
    "creation_date": TIME,
    "created_by": "bigint",
    "last_update_date": TIME,
    # These columns exist only in files written by an extract; otherwise they are read as null.
    **dict.fromkeys(ENCODED_AMOUNTS, "string"),
}

# The state schema written by the extract, with bucket columns widened to hold any total.
EXTRACTED_STATE = {**EXTRACT_STATE, **dict.fromkeys(BUCKETS, TOTAL_TYPE)}

INVOICE_BACKLOG = {
    **_columns_of_type(
        "string",
        "run_id sent_flag file_name invoice_number vin region load_status error_message",
    ),
    **_USER_AUDIT,
}

PAYMENT_UPDATES = {
    "invoice_id": "bigint",
    **_columns_of_type("string", "run_id payment check_date"),
    "staged_at": TIME,
}

TABLES = {
    "feed_runs": FEED_RUNS,
    "lookup_values": LOOKUP_VALUES,
    "vehicle_feed": VEHICLE_FEED,
    "vehicle_master": VEHICLE_MASTER,
    "value_changes": VALUE_CHANGES,
    "retention_list": RETENTION_LIST,
    "invoice_headers": INVOICE_HEADERS,
    "invoice_lines": INVOICE_LINES,
    "extract_state": EXTRACT_STATE,
    "invoice_backlog": INVOICE_BACKLOG,
    "payment_updates": PAYMENT_UPDATES,
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select and cast the given columns in order, filling missing columns with null."""
    existing = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in columns.items()
        )
    )


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, since the business rules treat only null as missing."""
    return derive(
        df,
        **{
            name: f"nullif({name}, '')"
            for name, dtype in df.dtypes
            if dtype == "string"
        },
    )


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    return conform_to_schema(spark.range(0).filter("false").select(), columns)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<input_dir>/<name>.parquet` with the table's declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(
        f"{input_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read each named table with `read_table`."""
    return [read_table(spark, input_dir, name) for name in names]
