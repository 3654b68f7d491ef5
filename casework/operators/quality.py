"""Input quality report: per table and column, rows, NULLs, sentinel times, repeated rows and
whether the column has its declared type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework.functions.times import is_sentinel
from casework.sources.tables import SCHEMAS, SchemaError, table_path

TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def table_quality(name: str, df: DataFrame, declared: T.StructType) -> DataFrame:
    """One row per declared column of one table, from a single aggregate over the table and
    one grouped count of its distinct whole rows."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in actual]
    if missing:
        raise SchemaError(f"table {name}: missing columns {', '.join(missing)}")
    cols = [f.name for f in declared.fields]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}"))
        if isinstance(actual[c], TIME_TYPES):
            aggs.append(F.count(F.when(is_sentinel(c), 1)).alias(f"s_{c}"))
    # Repeated rows: rows minus distinct whole rows, counted by a grouped aggregate and
    # attached to the one-row totals as a scalar subquery.
    repeats = df.select(*cols).groupBy(*cols).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)))
    one = df.agg(*aggs).withColumn("_rep", repeats.scalar())
    rows = []
    for f in declared.fields:
        c = f.name
        sentinel = F.col(f"s_{c}") if isinstance(actual[c], TIME_TYPES) else F.lit(None).cast("long")
        rows.append(F.struct(
            F.lit(c).alias("column_name"), F.col(f"n_{c}").cast("long").alias("n_null"),
            sentinel.cast("long").alias("n_sentinel"), F.lit(actual[c] == f.dataType).alias("schema_ok"),
        ))
    return one.select(F.lit(name).alias("table_name"), F.col("_rows").cast("long").alias("n_rows"),
                      F.col("_rep").cast("long").alias("n_repeated"), F.explode(F.array(*rows)).alias("_r")).select(
        "table_name", "_r.column_name", "n_rows", "_r.n_null", "_r.n_sentinel", "n_repeated", "_r.schema_ok"
    )


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rows for all twelve input tables; a missing table or column fails the run."""
    out = None
    for name, declared in SCHEMAS.items():
        try:
            df = spark.read.parquet(table_path(data_dir, name))
        except Exception as exc:
            raise SchemaError(f"table {name} is missing") from exc
        part = table_quality(name, df, declared)
        out = part if out is None else out.unionByName(part)
    return out
