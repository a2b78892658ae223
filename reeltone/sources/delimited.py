"""Read and write CSV and TSV files of free text, with a header and RFC 4180 quoting."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltone.sources.csv_records import read_records
from reeltone.sources.stored import OutputFolder

COMMA, TAB = ",", "\t"

# Override Spark's defaults, which trim values, escape with backslashes and rewrite line breaks inside quotes.
DIALECT = {
    "header": True,
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
READ_DIALECT = DIALECT | {"charToEscapeQuoteEscaping": '"'}

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
RECORDS_PER_FILE = 200_000

INFERRED_SPARK_TYPES = {
    "integer": "bigint",
    "number": "double",
    "timestamp": "timestamp",
    "boolean": "boolean",
}


def write_delimited(df: DataFrame, folder: str, separator: str) -> str:
    """Replace the folder's previous output with `df` and return the subfolder containing the new files.

    Null is written as an empty field and the empty string as two quotes, so no text is reserved as a null marker.
    """
    writer = df.write.options(
        **DIALECT, sep=separator, maxRecordsPerFile=RECORDS_PER_FILE
    )
    return OutputFolder(df.sparkSession, folder).replace(writer.csv)


def read_delimited(
    spark: SparkSession, folder: str, schema: str | StructType, separator: str
) -> DataFrame:
    """Read the output of `write_delimited` losslessly."""
    # Spark reads an unquoted empty field as `nullValue` and then as null. An empty `nullValue` would null out "" too.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        **READ_DIALECT, sep=separator, nullValue=null_sentinel, mode="FAILFAST"
    )
    return reader.csv(OutputFolder(spark, folder).current())


def read_untyped(spark: SparkSession, folder: str, separator: str = COMMA) -> DataFrame:
    """Read files with an unknown schema as string columns named after the header. Empty fields become null.

    Files are read in blocks, so they can be of any size.
    """
    path = OutputFolder(spark, folder).current()
    dialect = READ_DIALECT | {"sep": separator}
    csv_options = {
        name: str(value) for name, value in dialect.items() if name != "lineSep"
    }
    column_names = spark.read.options(**csv_options).csv(path).columns
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select(F.lit(0).alias("file_id"), "path", "length")
    )
    fields = F.from_csv(
        "record",
        ", ".join(f"field{n} STRING" for n in range(len(column_names))),
        csv_options,
    )
    return (
        read_records(files_df)
        .select(fields.alias("fields"))
        .select("fields.*")
        .toDF(*column_names)
    )


def _column(name: str) -> Column:
    """Reference a column by its quoted name, since headers may contain dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _matches_type(kind: str, value: Column) -> Column:
    pattern = {
        "integer": r"[+-]?\d+",
        "number": r"[+-]?(\d++\.?\d*+|\.\d+)([eE][+-]?\d+)?",
        "timestamp": r"[+-]?\d{4,}-\d\d-\d\d([T ]\d\d:\d\d.*)?",
        "boolean": "(?i:true|false)",
    }[kind]
    return F.when(
        value.rlike(rf"\A{pattern}\z"),
        value.try_cast(INFERRED_SPARK_TYPES[kind]).isNotNull(),
    ).otherwise(False)


def infer_column_types(untyped_df: DataFrame) -> DataFrame:
    """Infer the types of string columns in one full scan and return (ordinal, column_name, kind, n_rows).

    `kind` is the first of integer, number, timestamp and boolean that matches every nonempty value, otherwise string.
    Spark's schema inference is looser, parsing '1d' as a number and '12:30' as a timestamp, and needs an extra pass.
    """

    def build_column_profile(ordinal: int, name: str) -> Column:
        value = _column(name)
        type_candidates = [
            F.when(F.bool_and(F.when(value != "", _matches_type(kind, value))), kind)
            for kind in INFERRED_SPARK_TYPES
        ]
        return F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(name).alias("column_name"),
            F.coalesce(*type_candidates, F.lit("string")).alias("kind"),
            F.count("*").alias("n_rows"),
        )

    profiles = F.array(
        *(
            build_column_profile(ordinal, name)
            for ordinal, name in enumerate(untyped_df.columns)
        )
    )
    return untyped_df.agg(profiles.alias("columns")).select(F.inline("columns"))


def read_inferred(
    spark: SparkSession, folder: str, separator: str = COMMA
) -> DataFrame:
    """Read files with an unknown schema and cast each column to its inferred type."""
    untyped_df = read_untyped(spark, folder, separator)
    types = {
        profile.column_name: INFERRED_SPARK_TYPES.get(profile.kind, "string")
        for profile in infer_column_types(untyped_df).collect()
    }
    return untyped_df.select(
        *(_column(name).cast(types[name]).alias(name) for name in untyped_df.columns)
    )
