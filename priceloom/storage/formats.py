"""File formats for stored tables, with shared read and write options so that data round-trips."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from priceloom import files


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    source: str
    options: Mapping[str, object] = field(default_factory=dict)

    def write(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Write `df` to `folder`, which must not already exist."""
        df.write.options(**self.options).save(
            folder, self.source, partitionBy=list(partition_by) or None
        )

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> DataFrame:
        """Read with an explicit schema to avoid a schema inference scan."""
        return spark.read.load(files.literal(path), self.source, schema, **self.options)


FORMATS = {
    "parquet": FileFormat("parquet", {"compression": "zstd"}),
    # Fail fast on corrupt files. Raise the string length limit because one value may hold an entire snapshot.
    "json.gz": FileFormat(
        "json",
        {
            "compression": "gzip",
            "mode": "FAILFAST",
            "maxStringLen": 2**31 - 1,
            "timeZone": "UTC",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        },
    ),
    # Use RFC 4180 quoting, as BI tools expect, and preserve whitespace and line breaks inside values.
    "csv": FileFormat(
        "csv",
        {
            "header": True,
            "encoding": "UTF-8",
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "lineSep": "\n",
            "multiLine": True,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "enforceSchema": False,
            "mode": "FAILFAST",
        },
    ),
}
