"""CSV export and import with explicit null and trimming rules.

Files are written as part files with a header row, nulls as ``NA`` and fields quoted where
needed. Reading takes every field as text, trims surrounding white space, turns both the
empty field and ``NA`` into null and only then casts to the wanted types with ``try_cast``,
so a malformed number becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.functions.text import trim_unicode

NULL_TOKEN = "NA"


def write_csv(df: DataFrame, path: str, null_value: str = NULL_TOKEN) -> None:
    """Write ``df`` as header-bearing CSV part files under ``path`` (which must not exist)."""
    (df.write.mode("error").option("header", True).option("nullValue", null_value)
     .option("quote", '"').option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_values: tuple[str, ...] = ("", NULL_TOKEN)) -> DataFrame:
    """Read header-bearing CSV: fields trimmed, ``null_values`` as null, then cast to ``schema``.

    Without a schema every column stays text.
    """
    text = (spark.read.option("header", True).option("multiLine", True).option("quote", '"')
            .option("escape", '"').option("inferSchema", False).option("nullValue", None)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    exprs = []
    for name in text.columns:
        trimmed = trim_unicode(F.col(f"`{name}`"))
        cleaned = F.when(~trimmed.isin(*null_values), trimmed)
        target = schema[name].dataType if schema is not None and name in schema.fieldNames() else T.StringType()
        exprs.append((cleaned if isinstance(target, T.StringType) else cleaned.try_cast(target)).alias(name))
    return text.select(*exprs)
