"""Read and write CSV files with a header, in the RFC 4180 dialect used by spreadsheets."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.warehouse import TableSpec

# Quotes are escaped by doubling, with no other escape character. Surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a CSV file or directory, failing on a header mismatch or malformed record.

    Multiline values make files unsplittable, so supply large inputs as multiple files.
    """
    return spark.read.csv(
        path,
        spec.schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory in the format expected by ``read_csv``."""
    df.write.csv(path, **_CSV_OPTIONS)
