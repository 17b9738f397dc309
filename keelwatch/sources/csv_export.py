"""Parse CSV exports of keyed tables, retaining each invalid line with its rejection reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from keelwatch.functions.conditions import first_match
from keelwatch.operators.ordering import first_per_group
from keelwatch.operators.reshape import explode_variants
from keelwatch.schemas import DATE, INT, Table

# RFC 4180: a quote inside a quoted field is doubled.
CSV_OPTIONS = {"escape": '"'}
QUOTED_FIELD_PATTERN = r'(?<=^|,)"[^"]*+(?:""[^"]*+)*+"'

# Casting alone would accept padded numbers and partial dates.
TYPE_PATTERNS = {
    INT: r"\A[+-]?[0-9]+\z",
    DATE: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def read_lines(
    spark: SparkSession, directory: str, line_end: str | None = None
) -> DataFrame:
    """Read raw CSV lines into `texto`, with a `linha` sort key based on file name and position in the file.

    If `line_end` is omitted, any standard line separator is accepted.
    """
    position = F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("index"),
    )
    lines = spark.read.text(str(directory), lineSep=line_end)
    return lines.select(position.alias("linha"), F.col("value").alias("texto"))


def unpack_lines(archived_lines: DataFrame, directory: str) -> DataFrame:
    """Write an archived export's lines to CSV files and read them back in the same order."""
    archived_lines.orderBy("linha").select("texto").write.text(directory, lineSep="\n")
    return read_lines(archived_lines.sparkSession, directory, line_end="\n")


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Add the table's typed columns and a rejection reason, `motivo` (null if valid). Drop blank lines and headers."""
    text = F.col("texto")
    header_pattern = rf'\A("?){table.columns[0]}\1(,|\z)'
    string_schema = ", ".join(f"{column} string" for column in table.columns)
    parse_exprs = {
        "_fields": F.from_csv(text, string_schema, CSV_OPTIONS),
        "_bare": F.regexp_replace(text, QUOTED_FIELD_PATTERN, "_"),
    }
    # Use a generator to block predicate pushdown, which would reparse each line for downstream filters.
    parsed_lines = lines.filter((text != "") & ~text.rlike(header_pattern)).select(
        "linha", "texto", explode_variants([parse_exprs])
    )

    typed_columns = {
        field.name: _cast_field(F.col("_fields")[field.name], field.dataType)
        for field in table.fields
    }
    cast_failures = {
        f"bad_{field.name}": F.col("_fields")[field.name].isNotNull()
        & typed_columns[field.name].isNull()
        for field in table.fields
        if field.dataType in TYPE_PATTERNS
    }
    rejection_reason = first_match(
        {
            "open_quote": (F.regexp_count(text, F.lit('"')) % 2 == 1)
            | F.col("_bare").rlike('(^|,)"'),
            "field_count": F.regexp_count("_bare", F.lit(","))
            != len(table.columns) - 1,
            **{
                f"null_{column}": typed_columns[column].isNull() for column in table.key
            },
            **cast_failures,
        }
    )
    return parsed_lines.withColumns({**typed_columns, "motivo": rejection_reason}).drop(
        "_fields", "_bare"
    )


def get_latest_records(parsed_lines: DataFrame, table: Table) -> DataFrame:
    """Return the last valid record for each key, with only the table's columns."""
    valid_rows = parsed_lines.filter(F.col("motivo").isNull()).select(
        "linha", *table.columns
    )
    return first_per_group(valid_rows, table.key, [F.desc("linha")]).drop("linha")


def _cast_field(field: Column, data_type: DataType) -> Column:
    return (
        F.when(field.rlike(TYPE_PATTERNS[data_type]), field.try_cast(data_type))
        if data_type in TYPE_PATTERNS
        else field
    )
