"""Sinks for previewing results on the console and exporting them to files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType

from visitlens.defaults import PREVIEW_ROWS

# By default, Spark's CSV writer trims whitespace and backslash-escapes quotes, and its text formats
# truncate timestamps to milliseconds. Exact values matter here, so override those defaults.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
EXPORT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def preview(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Print the first ``n`` rows for inspection and return the DataFrame unchanged."""
    df.show(n)
    return df


def export(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write ``df`` to a folder that must not exist yet. For CSV, serialize arrays as JSON."""
    if file_format == "csv":
        array_columns = [
            field.name for field in df.schema if isinstance(field.dataType, ArrayType)
        ]
        df = df.select(
            *(
                to_json(name).alias(name) if name in array_columns else name
                for name in df.columns
            )
        )
    df.write.format(file_format).options(**EXPORT_OPTIONS[file_format]).save(path)
