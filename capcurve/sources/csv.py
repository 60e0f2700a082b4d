"""Read and write UTF-8 CSV with a header row, using options that round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from capcurve.errors import MissingInputError
from capcurve.sources.files import Location

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: Location, name: str) -> None:
    """Write ``<name>.csv`` as part files in row order, overwriting any existing output.

    Nulls are written as empty fields, and empty strings as ``""``.
    """
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        (folder / f"{name}.csv").path
    )


def read_csv(folder: Location, name: str, schema: StructType | str) -> DataFrame:
    """Read the file or folder ``<name>.csv``, whose header must match the schema."""
    location = folder / f"{name}.csv"
    if not location.exists():
        raise MissingInputError(f"CSV not found: {location.path}")
    # Spark reads "" as null when nullValue is empty, so use a sentinel that never occurs in the data.
    reader = folder.spark.read.options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    return reader.csv(location.path, schema=schema, multiLine=True, enforceSchema=False)
