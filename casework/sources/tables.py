"""Input tables: declared schemas, validated loading and snapshot helpers.

Every input is a Parquet table named after its role (``cases.parquet`` and so on) under one
data directory. Loading validates the declared schema and selects only declared columns, so
Catalyst prunes the scan to the columns a query really uses.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NTZ = T.TimestampNTZType()
TS = T.TimestampType()
STR = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "cases": _schema(
        ("case_id", LONG), ("process_id", INT), ("complement_id", INT), ("customer_key", STR),
        ("customer_name", STR), ("text", STR), ("started_at", NTZ), ("deadline_at", NTZ),
        ("ended_at", NTZ), ("cancelled_at", NTZ),
    ),
    "activities": _schema(
        ("case_id", LONG), ("type_id", INT), ("agent_id", LONG), ("description", STR),
        ("started_at", NTZ), ("due_at", NTZ), ("ended_at", NTZ), ("closing_note", STR),
        ("updated_at", TS),
    ),
    "activity_types": _schema(("type_id", INT), ("process_id", INT), ("team_id", INT)),
    "teams": _schema(("team_id", INT), ("team", STR)),
    "agents": _schema(("agent_id", LONG), ("agent", STR)),
    "processes": _schema(("process_id", INT), ("process", STR)),
    "complements": _schema(("complement_id", INT), ("complement", STR)),
    "roster": _schema(("route_group", STR), ("analyst", STR), ("status", STR), ("loaded_at", TS)),
    "form_values": _schema(("case_id", LONG), ("process_id", INT), ("field_id", INT), ("value", STR)),
    "customers": _schema(
        ("customer_key", STR), ("name", STR), ("plan_id", INT), ("plan", STR), ("kinship", STR),
        ("member_type", STR), ("joined_at", NTZ), ("left_at", NTZ),
    ),
    "contacts": _schema(
        ("customer_key", STR), ("request_id", LONG), ("reason", STR), ("closed_at", TS),
        ("sla_exit_at", TS),
    ),
    "ledger": _schema(
        ("case_id", LONG), ("analyst", STR), ("route_group", STR), ("phase", STR), ("origin", STR),
        ("assigned_at", TS), ("updated_at", TS), ("reason", STR), ("risk", STR),
    ),
}

# Optional inputs: when absent they are typed empty tables.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "amounts": _schema(("case_id", LONG), ("kind", STR), ("value", STR)),
    "links": _schema(("case_id", LONG), ("linked_key", STR)),
    "directory": _schema(("analyst", STR), ("email", STR)),
}

# Dimensions stay small whatever the data volume (a fixed number of processes, teams, step
# types, agents and roster rows), so joins against them broadcast them.
DIMENSIONS = frozenset({"activity_types", "teams", "agents", "processes", "complements", "roster"})

LEDGER_COLUMNS = [f.name for f in SCHEMAS["ledger"].fields]


class SchemaError(ValueError):
    """An input table is missing, lacks a declared column or has the wrong type."""


def prepare_session(spark: SparkSession) -> None:
    """Session settings the jobs rely on: UTC session time and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str, schema: T.StructType) -> None:
    actual = {f.name.lower(): f.dataType for f in df.schema.fields}
    for f in schema.fields:
        if f.name not in actual:
            raise SchemaError(f"table {name}: missing column {f.name}")
        if actual[f.name] != f.dataType:
            raise SchemaError(
                f"table {name}: column {f.name} is {actual[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )


def load(spark: SparkSession, data_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Reads one input table, validates its declared schema and keeps declared columns."""
    schema = SCHEMAS.get(name) or OPTIONAL_SCHEMAS.get(name)
    try:
        df = spark.read.parquet(table_path(data_dir, name))
    except Exception as exc:  # the reader raises AnalysisException for a missing path
        if name in OPTIONAL_SCHEMAS:
            return empty_table(spark, OPTIONAL_SCHEMAS[name])
        raise SchemaError(f"table {name}: cannot read {table_path(data_dir, name)}") from exc
    if schema is None:
        return df
    if validate:
        check_schema(df, name, schema)
    return df.select(*[F.col(f.name) for f in schema.fields])


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A typed table with no rows, standing in for an optional input."""
    return spark.createDataFrame([], schema)


def latest_snapshot(df: DataFrame, ts: str = "loaded_at") -> DataFrame:
    """Rows of the newest whole load: those at the table-wide maximum of ``ts``.

    The maximum is a one-row aggregate joined back by broadcast, so the table is scanned with
    a partial aggregate and no window over the whole table.
    """
    newest = df.agg(F.max(ts).alias("_newest"))
    return df.join(F.broadcast(newest), F.col(ts) == F.col("_newest"), "left_semi")


class Inputs:
    """Lazily loaded input tables of one data directory, plus the optional ones."""

    def __init__(self, spark: SparkSession, data_dir: str, validate: bool = True,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.validate = validate
        self._cache: dict[str, DataFrame] = dict(overrides or {})
        prepare_session(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or (name not in SCHEMAS and name not in OPTIONAL_SCHEMAS):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load(self.spark, self.data_dir, name, self.validate)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> Inputs:
        """A copy of these inputs where one table is replaced, e.g. a newer ledger."""
        other = Inputs(self.spark, self.data_dir, self.validate, dict(self._cache))
        other._cache[name] = df
        return other

    def validate_all(self, names: Iterable[str] = SCHEMAS) -> None:
        for n in names:
            self.table(n)


def dim(df: DataFrame) -> DataFrame:
    """Marks a fixed-size dimension for a broadcast join."""
    return F.broadcast(df)


def col_or_null(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)
