"""Comma-separated text with a header line.

Reader and writer share one set of options so text survives a round trip:
surrounding spaces are kept, quotes are escaped by doubling (RFC 4180), a
quoted empty field is an empty string and an unquoted empty field is null, and
quoted line breaks are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# What the reader takes an unquoted empty field for before it becomes null. Left at its
# default, the empty string, it would turn quoted empty fields into nulls too. No value can
# equal it, as the reader drops NUL characters from values.
_NO_VALUE = "\u0000no value\u0000"


def read_csv_with_header(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files whose header names the columns; every value is a string.

    Values may hold quoted line breaks, and large files are still read by many tasks. A first
    pass looks for lines with an odd number of quotes. Without any, no value spans lines and
    Spark's reader can split the files; otherwise their lines are joined to records first.
    """
    options = {**_OPTIONS, "nullValue": _NO_VALUE}
    lines = spark.read.text(path, lineSep="\n")
    if lines.where((_quotes() % 2 == 1) | F.contains("value", F.lit("\r"))).isEmpty():
        return spark.read.options(**options).csv(path)
    columns = spark.read.options(**options, multiLine="true").csv(path).columns
    schema = ", ".join(f"`{c.replace('`', '``')}` STRING" for c in columns)
    records = _records(lines).where("number > 1 AND record != ''")
    return records.select(F.from_csv("record", schema, options).alias("_row")).select("_row.*")


def _quotes() -> Column:
    return F.length("value") - F.length(F.replace("value", F.lit('"')))


def _records(lines: DataFrame) -> DataFrame:
    """(file, number, record): the records of each file, numbered from 1, with their line breaks.

    A line begins a record when the number of quotes before it in its file is even. Each block
    of a file counts its own quotes and records; only the counts, one row per block, are added
    up over a whole file.
    """
    block = ["_file", "_block"]
    placed = lines.select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_line"), "value", _quotes().alias("_quotes")
    )

    def with_total_before(rows: DataFrame, column: str, name: str) -> DataFrame:
        earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        totals = rows.groupBy(*block).agg(F.sum(column).alias(name))
        return rows.join(totals.select(*block, F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name)), block)

    upto = Window.partitionBy(*block).orderBy("_line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quotes = with_total_before(placed, "_quotes", "_before")
    begins = ((F.col("_before") + F.sum("_quotes").over(upto) - F.col("_quotes")) % 2 == 0).cast("long")
    counted = with_total_before(quotes.withColumn("_begins", begins), "_begins", "_records")
    # A line that goes on with a record has the number of the last one that began.
    numbered = counted.withColumn("number", F.col("_records") + F.sum("_begins").over(upto))
    parts = F.array_sort(F.collect_list(F.struct("_block", "_line", "value")))
    whole = F.array_join(F.transform(parts, lambda x: x["value"]), "\n")
    return numbered.groupBy(F.col("_file").alias("file"), "number").agg(F.regexp_replace(whole, "\r$", "").alias("record"))


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header into the columns and types of ``schema``, by name.

    A value that its type cannot hold fails the job.
    """
    text = read_csv_with_header(spark, path)
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_csv_with_header(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header line into the new folder ``path``."""
    df.write.mode("errorifexists").options(**_OPTIONS, quoteAll="false").csv(path)


def read_numeric_text(spark: SparkSession, path: str, header: str | None = None) -> DataFrame:
    """Comma-separated numeric text files as one ``values`` array<double> per line.

    Lines equal to ``header`` are dropped wherever they occur (exports are often
    concatenated, repeating the header); every other line must hold only
    numbers, or the job fails. Files are split across tasks as usual.
    """
    from legwork.operators.regression import numeric_values

    lines = spark.read.text(path)
    values = numeric_values(F.col("value"), header).alias("values")
    return lines.select(values).where(F.col("values").isNotNull())
