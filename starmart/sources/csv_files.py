"""The CSV dialect: UTF-8, a header row, comma delimiters, and quotes escaped by doubling.

A CSV table is a single file or a folder of part files, ordered by file name.
Quoted fields may contain line breaks, and Spark's built-in reader cannot split such a file across
tasks. Output files are kept small for that reason; for external files, see ``csv_table``.
"""

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import count, expr

from starmart.functions.parsing import quoted
from starmart.sources.files import replacing

RECORDS_PER_FILE = 1_000_000

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# If unset, charToEscapeQuoteEscaping is NUL, which would drop NUL characters from quoted values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


def create_csv_reader(spark: SparkSession) -> DataFrameReader:
    """Create a reader for :func:`write_csv` output that rejects mismatched part file headers."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace empty strings and ``NULL_MARKERS`` with null in every string column."""
    markers_sql = ", ".join(f"'{marker}'" for marker in ("", *NULL_MARKERS))
    return df.withColumns(
        {
            name: expr(
                f"CASE WHEN {quoted(name)} NOT IN ({markers_sql}) THEN {quoted(name)} END"
            )
            for name, data_type in df.dtypes
            if data_type == "string"
        }
    )


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> int:
    """Overwrite the CSV table at ``path`` only if the write succeeds, and return the row count."""
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        emptyValue="",
        # Quote nulls in single-column tables, because readers skip blank lines.
        nullValue='""' if len(df.columns) == 1 else "",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
        maxRecordsPerFile=RECORDS_PER_FILE,
    )
    with replacing(df.sparkSession, path) as staging_path:
        writer.csv(staging_path, compression=compression)
    return observation.get["rows"]
