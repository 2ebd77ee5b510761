"""File formats with matching read and write options, so that rows round-trip."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.filesystem import HadoopPath

# Second precision with no time zone, for spreadsheet compatibility.
PLAIN_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_SINGLE_BYTE_ENCODING = "ISO-8859-1"


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with its write and read options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to a folder that does not exist yet."""
        df.write.save(
            path, self.name, partitionBy=list(partition_by), **self.write_options
        )

    def read(
        self, spark: SparkSession, paths: str | list[str], schema: str, **options
    ) -> DataFrame:
        """Read files with an explicit schema."""
        return spark.read.load(paths, self.name, schema, **self.read_options, **options)

    def stream(
        self, spark: SparkSession, path: str, schema: str, **options
    ) -> DataFrame:
        """Stream a single file, or all existing and future files under a folder, recursively."""
        if HadoopPath(spark, path).is_file():
            # The file stream source requires a folder or a glob, so wrap the file name in a glob.
            folder, separator, name = path.rpartition("/")
            path = f"{folder}{separator}{{{name}}}"
        reader = spark.readStream.options(
            **self.read_options, **options, recursiveFileLookup=True
        )
        return reader.load(path, self.name, schema)


class _HeaderlessCsv(FileFormat):
    """Headerless CSV, where the parser would mistake a leading U+FEFF in the data for a BOM."""

    def read(
        self, spark: SparkSession, paths: str | list[str], schema: str, **options
    ) -> DataFrame:
        """Parse the files with a single-byte encoding, then decode string columns as UTF-8."""
        df = super().read(
            spark, paths, schema, encoding=_SINGLE_BYTE_ENCODING, **options
        )
        str_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        as_utf8 = {
            name: F.encode(name, _SINGLE_BYTE_ENCODING).cast("string")
            for name in str_cols
        }
        return df.withColumns(as_utf8)


def csv_format(header: bool = True, timestamp_format: str | None = None) -> FileFormat:
    """Build an RFC 4180 CSV format with UTC timestamps, by default ISO 8601 with milliseconds.

    Spark's CSV defaults trim padded ids, read an empty id as null and split a row at a quoted
    line break. This format writes null as an empty field and the empty string as ``""``, and
    preserves text unchanged.
    """
    common = {
        "header": str(header).lower(),
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timeZone": "UTC",
    }
    if timestamp_format:
        common["timestampFormat"] = timestamp_format
    # Multiline CSV files are not splittable, so keep them small.
    write_options = {**common, "maxRecordsPerFile": "2000000"}
    # Use a null sentinel that appears in no file, so only unquoted empty fields are read as null.
    read_options = {
        **common,
        "multiLine": "true",
        "nullValue": uuid4().hex,
        "mode": "FAILFAST",
    }
    return (FileFormat if header else _HeaderlessCsv)(
        "csv", write_options, read_options
    )


CSV = csv_format()
HEADERLESS_CSV = csv_format(header=False)
PARQUET = FileFormat("parquet")
# On JSON payloads, BEST_SPEED writes twice as fast as the default, with about 17% larger output.
GZIP_PARQUET = FileFormat(
    "parquet", {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
)
