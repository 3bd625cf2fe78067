"""Readers for the raw inputs.

The eligibility drop arrives as text (a CSV export, or the same columns stored as Parquet strings).
Readers bind columns by name, ignoring case, and never infer types, so a stray value can not change
a column's type between drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.functions.days import DAY_COLUMNS

# Raw eligibility columns, in the order the library uses them.
OFFER_DAY_COLUMNS = ["customer_id", "product", *DAY_COLUMNS]
# Header aliases accepted for the customer column of a CSV drop.
CUSTOMER_ID_ALIASES = ("customer_id", "customerid")

# CSV options that keep texts as they are: quotes inside a field are doubled, backslashes and spaces mean themselves.
CSV_TEXT = {"escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

UPDATE_SCHEMA = (
    "change_id bigint, customer_id bigint, product string, op string, monday int, tuesday int, "
    "wednesday int, thursday int, friday int, saturday int, changed_at timestamp, received_at timestamp"
)
INCUMBENT_SCHEMA = "customer_id bigint, product string, day string"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _as_text_columns(df: DataFrame) -> DataFrame:
    """Select the raw eligibility columns by name (case-insensitive) as strings."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for want in OFFER_DAY_COLUMNS:
        aliases = CUSTOMER_ID_ALIASES if want == "customer_id" else (want,)
        found = next((by_lower[a] for a in aliases if a in by_lower), None)
        if found is None:
            raise ValueError(f"eligibility input lacks a column named {want!r}; has {df.columns}")
        cols.append(F.col(f"`{found}`").cast("string").alias(want))
    return df.select(*cols)


def read_offer_days(spark: SparkSession, path: str) -> DataFrame:
    """Raw eligibility lines from Parquet, every column as text."""
    return _as_text_columns(spark.read.parquet(path))


def read_offer_days_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Raw eligibility lines from a CSV export with a header, every column as text.

    No schema is given to the reader: an explicit CSV schema binds by position, and the column
    order of an export is not guaranteed. Columns are matched by header name instead. Quoted fields
    may hold commas and doubled quotes; ``multi_line`` also allows line breaks in them, at the price
    of reading each file in a single task.
    """
    raw = (
        spark.read.options(**CSV_TEXT)
        .option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .csv(path)
    )
    return _as_text_columns(raw)


def read_schedule_csv(spark: SparkSession, path: str) -> DataFrame:
    """A schedule that was exported as CSV: CustomerId, product, day, fitness."""
    raw = spark.read.options(**CSV_TEXT).option("header", True).option("multiLine", True).csv(path)
    return raw.select(F.col("CustomerId").cast("bigint"), "product", "day", F.col("fitness").cast("int"))


def read_updates(spark: SparkSession, path: str) -> DataFrame:
    """The eligibility change feed."""
    return spark.read.parquet(path).select(*[c.split(" ")[0] for c in UPDATE_SCHEMA.split(", ")])


def read_incumbent_plan(spark: SparkSession, path: str) -> DataFrame:
    """The company's existing plan: customer_id, product, free-text day."""
    return spark.read.parquet(path).select("customer_id", "product", "day")
