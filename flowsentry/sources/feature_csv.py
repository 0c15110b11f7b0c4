"""Feature tables as CSV files for other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A file is read by one task, as names in its header may hold line breaks.
ROWS_PER_FILE = 500_000
#: Quotes inside a quoted field are doubled, as most tools expect; blanks around a name stay.
_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_feature_csv(spark: SparkSession, features: str, names: list[str], split: str, path: str, compression: str = "none") -> None:
    """Write one split of the feature table at ``features`` as CSV files with a header.

    Columns are record_id, attack (the family) and one per feature.  A missing
    value is an empty field.  Feature names may differ in case alone, so the
    files are written by a session that tells such names apart.  With
    ``compression`` "gzip" they take a small part of the space, as most
    features of a row are zeros or values that many rows share.
    """
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    rows = exact.read.parquet(features).where(F.col("split") == split)
    (rows.select("record_id", F.col("family").alias("attack"), *[F.col("features")[i].alias(name) for i, name in enumerate(names)])
     .write.options(**_FORMAT, compression=compression).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path))


def read_feature_csv(spark: SparkSession, path: str, n_features: int) -> DataFrame:
    """Rows (record_id, attack, features) of files that ``write_feature_csv`` wrote."""
    values = [f"f{i}" for i in range(n_features)]
    schema = ", ".join(["record_id long", "attack string", *[f"{v} double" for v in values]])
    return (spark.read.schema(schema).options(**_FORMAT, multiLine=True).csv(path)
            .select("record_id", "attack", F.array(*values).alias("features")))
