"""Read and write the scorecard as CSV for use in spreadsheets."""

from pyspark.sql import DataFrame, SparkSession

from chargelens.schemas import SCORECARD_SCHEMA

# Use standard CSV quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_scorecard(scorecard: DataFrame, path: str) -> DataFrame:
    """Overwrite the scorecard at ``path``, sorted by hospital, and return the rows read back from storage."""
    sorted_scorecard = scorecard.select(*SCORECARD_SCHEMA.names).orderBy(
        "hospital_id", "hospital_name", "mrf_version"
    )
    sorted_scorecard.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return read_scorecard(scorecard.sparkSession, path)


def read_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """Read the scorecard, treating unquoted empty cells as null and quoted ones as empty strings."""
    reader = spark.read.schema(SCORECARD_SCHEMA).options(**_CSV_OPTIONS)
    # Spark reads both as null by default; a nullValue that never occurs in the data keeps them distinct.
    return reader.csv(
        path, multiLine=True, lineSep="\n", nullValue="\uffff", mode="FAILFAST"
    )
