"""CSV import and export for other systems. Internal tables are stored as Parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from billfold import schemas
from billfold.functions.expressions import with_columns_evaluated_once
from billfold.functions.money import parse_decimal
from billfold.sources import filesystem

PART_FILES = "part-*.csv"
SUMMARY_SCHEMAS = {"city": schemas.CITY_SUMMARY, "customer": schemas.CUSTOMER_SUMMARY}

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]++(?:"[^,"]*+"[^,"]*+)*+|'


def write_csv(df: DataFrame, directory: str, single_file: bool = False) -> None:
    """Overwrite `directory` with CSV files that each have a header.

    `single_file` is for small exports: upstream stages stay parallel, but one task writes every
    row. Raises FileExistsError if the directory contains anything but a previous export.
    """
    spark = df.sparkSession
    n_visible, n_parts = (
        filesystem.count(spark, directory, glob) for glob in ("[!_.]*", PART_FILES)
    )
    if n_visible > n_parts or filesystem.is_file(spark, directory):
        raise FileExistsError(
            f"{directory} is not an earlier CSV export, so it is not overwritten"
        )
    output_df = df.repartition(1) if single_file else df
    output_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(str(directory))


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or a `write_csv` directory. Without a schema, all columns are strings.

    Values round-trip unchanged, except that '' becomes null.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    if not filesystem.is_file(spark, path):
        if not filesystem.count(spark, path, PART_FILES):
            raise FileNotFoundError(
                f"{path} is neither a file nor a folder of {PART_FILES} files"
            )
        reader.option("pathGlobFilter", PART_FILES)
    return reader.csv(filesystem.escape_glob(path), schema)


def read_summary_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a 'city' or 'customer' summary file or directory. City summaries may include n_bills."""
    if kind not in SUMMARY_SCHEMAS:
        raise ValueError(f"kind must be one of {sorted(SUMMARY_SCHEMAS)}, not {kind!r}")
    has_n_bills = kind == "city" and "n_bills" in read_csv(spark, path).columns
    summary = read_csv(
        spark, path, schemas.CITY_TOTALS if has_n_bills else SUMMARY_SCHEMAS[kind]
    )
    # Summary keys are never null, so a key that is read as null was written as ''.
    return summary.fillna("", subset=summary.columns[0])


def read_csv_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read the part files in a directory as (file_name, line) rows. Large files are split."""
    lines = spark.read.text(
        filesystem.escape_glob(directory), pathGlobFilter=PART_FILES
    )
    # Spark reports URI-encoded file names. Escape '+' so that it is not decoded as a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return lines.select(file_name.alias("file_name"), F.col("value").alias("line"))


def read_invoices_csv(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of invoice exports and parse the records with `parse_invoice_lines`."""
    return parse_invoice_lines(read_csv_lines(spark, directory))


def parse_invoice_lines(lines: DataFrame) -> DataFrame:
    """Parse each part file record into a typed row with its file_name.

    Headers and empty lines are skipped. A record with an unclosed quote, the wrong field count
    or an invalid amount gets null fields and its raw line in bad_line. Spark's CSV reader accepts
    some of these silently, which is why the fields are split here.
    """
    schema = schemas.INVOICE_FIELDS
    name = F.col("file_name")
    line = F.col("line")
    is_record = (
        name.startswith("part-")
        & name.endswith(".csv")
        & ~line.isin("", ",".join(schema.names))
    )
    records = with_columns_evaluated_once(
        lines.filter(is_record), fields=_split_record(line)
    )

    values, well_formed = {}, F.size("fields") == len(schema)
    for position, field in enumerate(schema):
        text = F.nullif(F.get("fields", position), F.lit(""))
        if field.dataType == schemas.MONEY:
            values[field.name] = parse_decimal(text)
            well_formed &= text.isNull() | F.col(field.name).isNotNull()
        else:
            values[field.name] = text
    return with_columns_evaluated_once(records, **values).select(
        name,
        *[F.when(well_formed, F.col(column)).alias(column) for column in schema.names],
        F.when(well_formed, None).otherwise(line).alias("bad_line"),
    )


def _split_record(line: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quotes are unbalanced."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    terminated = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"),
        F.transform(fields, unquote),
    )
