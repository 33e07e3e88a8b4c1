"""The raw order-item feed: landing it under its fixed schema, and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordercast.schemas import LANDED_FEED_COLUMNS, RAW_FEED_COLUMNS
from ordercast.sources.tables import read_table

FEED_TABLE = "order_item_feed"

# Options of the comma-separated extract: one header row, double quotes with
# doubled quotes inside a field, Latin-1 text.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "ISO-8859-1",
    "nullValue": "\0",  # an empty field without quotes; a quoted one is an empty text
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
}


def _typed(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Cast each named column to its landed type; a value that does not parse is NULL."""
    out = []
    for name, typ in columns:
        c = F.col(name)
        if dict(df.dtypes).get(name) != typ:
            c = c.try_cast(typ)
        out.append(c.alias(name))
    return df.select(out)


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The landed feed of a data folder, with the 53 source columns and ``ingested_at``."""
    return _typed(read_table(spark, root, FEED_TABLE), LANDED_FEED_COLUMNS)


def breaks_in_quotes(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of the files may hold a line break: some line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_raw_csv(spark: SparkSession, path: str, ingested_at: str | None = None) -> DataFrame:
    """Read extract files, binding the 53 columns by position.

    Every field is read as text and then cast, so a numeric field that does
    not parse becomes NULL instead of failing the load; text keeps accents,
    commas, quotes, case and blanks as delivered.  ``ingested_at`` is the given
    landing time, else each file's modification time.  Files are split over tasks
    unless a quoted field holds a line break; then each file is one task.
    """
    text_schema = T.StructType([T.StructField(n, T.StringType(), True) for n, _ in RAW_FEED_COLUMNS])
    raw = (spark.read.options(**CSV_OPTIONS).option("multiLine", breaks_in_quotes(spark, path)).option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false").schema(text_schema).csv(path))
    if ingested_at is None:
        landed = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    else:
        landed = F.lit(ingested_at).cast("timestamp_ntz")
    raw = raw.withColumn("ingested_at", landed)
    return _typed(raw, LANDED_FEED_COLUMNS)


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write feed rows as the extract does: Latin-1, quoted, one header row per file."""
    (df.select([n for n, _ in RAW_FEED_COLUMNS]).write
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("encoding", "ISO-8859-1").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("emptyValue", '""')
     .csv(path))


def ingest_raw_feed(spark: SparkSession, source: str | DataFrame, landing_path: str,
                    fmt: str = "parquet", ingested_at: str | None = None) -> DataFrame:
    """Land the feed under its fixed schema and return the landed table.

    ``source`` is a folder of extract files (``fmt='csv'``), a Parquet dataset
    (``fmt='parquet'``) or an already loaded DataFrame.  Nothing is dropped,
    de-duplicated, trimmed or recased; the landed rows equal the input rows.
    """
    if isinstance(source, DataFrame):
        df = _typed(source, LANDED_FEED_COLUMNS)
    elif fmt == "csv":
        df = read_raw_csv(spark, source, ingested_at)
    else:
        df = _typed(spark.read.parquet(source), LANDED_FEED_COLUMNS)
    df.write.parquet(landing_path)
    return spark.read.parquet(landing_path)
