"""CSV staging folders for transferring data between the lake and a warehouse."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from beaconlake.folders import Folder

# Standard CSV: quotes are doubled, an empty field is null, and "" is the empty string.
# The header keeps a value with a leading byte order mark from appearing at the start of the file.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# Warehouses COPY from gzip files. Higher compression levels are slower and gain little on random IDs.
_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def stage_csv(df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the staging folder with ``df`` as gzipped CSV files."""
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, timestampFormat=_TIME_FORMAT
    )
    writer.options(**_COMPRESSION).partitionBy(*partition_by).csv(folder.path)


def read_staged(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read staged CSV files, preserving strings exactly and failing on malformed input."""
    # Spark turns every value that equals nullValue into null, even a quoted one, so the sentinel
    # must be a string that cannot occur in the data. Empty fields are null regardless.
    reader = folder.spark.read.options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex, multiLine=True
    )
    return reader.csv(folder.path, schema=schema, mode="FAILFAST")
