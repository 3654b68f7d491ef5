"""Report stage: report families, SLA scorecard and totals, recipients and the export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework.config import Config
from casework.functions.relational import count_if, number_rows
from casework.functions.text import clean_name, not_blank
from casework.sources.tables import dim

BUCKETS = (("on_time", "ON_TIME"), ("due_tomorrow", "DUE_TOMORROW"), ("due_today", "DUE_TODAY"), ("overdue", "OVERDUE"))


def report_family(classified: DataFrame, processes: DataFrame, cfg: Config) -> DataFrame:
    """Adds ``family``: the report family of each case's process name (trimmed, matched
    case-sensitively): by name prefix, the exact names of the 'other' processes, else
    'UNMAPPED'; a NULL or empty name is 'NO_PROCESS'."""
    others = processes.filter(F.col("process_id").isin(*cfg.other_family_process_ids)).select(
        F.col("process").alias("_other")
    ).distinct()
    name = F.trim(F.col("process"))
    j = classified.join(dim(others), name == F.col("_other"), "left")
    fam = F.when(name.isNull() | (name == ""), "NO_PROCESS")
    for prefix, family in cfg.family_prefixes:
        fam = fam.when(name.startswith(prefix), family)
    fam = fam.when(F.col("_other").isNotNull(), "OTHER").otherwise("UNMAPPED")
    return j.withColumn("family", fam).drop("_other")


def _bucket_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct cases in total and per deadline bucket; each case is reduced to one row of
    flags first, so one aggregate replaces five distinct counts."""
    per_case = df.groupBy(*keys, "case_id").agg(
        *[F.max(F.col("case_sla") == v).alias(n) for n, v in BUCKETS]
    )
    return per_case.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        *[count_if(F.col(n)).alias(n) for n, _ in BUCKETS],
    )


def sla_scorecard(with_family: DataFrame, cfg: Config) -> DataFrame:
    """Per report family present, distinct cases in total and per case-deadline bucket, with
    the display position: the known families first in fixed order, then by total
    descending and name. The family table has a handful of rows, so its ordering window is
    tiny."""
    agg = _bucket_counts(with_family, ["family"])
    fixed = F.lit(len(cfg.family_order))
    for i, f in reversed(list(enumerate(cfg.family_order))):
        fixed = F.when(F.col("family") == f, F.lit(i)).otherwise(fixed)
    w = Window.orderBy(fixed, F.col("total").desc(), F.col("family"))
    return agg.select(
        F.row_number().over(w).cast("int").alias("position"), "family", "total",
        *[n for n, _ in BUCKETS],
    )


def sla_totals(classified: DataFrame) -> DataFrame:
    """The scorecard's five counts over all classified cases: always exactly one row."""
    flags = classified.select("case_id", *[(F.col("case_sla") == v).alias(n) for n, v in BUCKETS])
    return flags.agg(
        F.count_distinct("case_id").alias("total"),
        *[F.count_distinct(F.when(F.col(n), F.col("case_id"))).alias(n) for n, _ in BUCKETS],
    )


AUDIENCES = (("REGULATOR", ("REGULATOR",)), ("OMBUDSMAN_OTHER", ("OMBUDSMAN", "OTHER")),
             ("ALL", ("REGULATOR", "OMBUDSMAN", "OTHER")))


def recipients(with_family: DataFrame, directory: DataFrame) -> DataFrame:
    """Who gets the report, per audience: distinct non-blank assignees (clean name) with
    their mail address from ``directory`` (analyst, email): the smallest one that isn't blank, or NULL."""
    a = with_family.filter(not_blank("analyst")).select("family", clean_name("analyst").alias("analyst_key"))
    rows = None
    for audience, fams in AUDIENCES:
        part = a.filter(F.col("family").isin(*fams)).select(F.lit(audience).alias("audience"), "analyst_key")
        rows = part if rows is None else rows.unionByName(part)
    addr = directory.filter(not_blank("email")).groupBy(clean_name("analyst").alias("analyst_key")).agg(
        F.min("email").alias("email"))
    return rows.distinct().join(dim(addr), "analyst_key", "left").select("audience", "analyst_key", "email")


EXPORT_COLUMNS = [
    "position", "case_id", "analyst", "customer_key", "customer_name", "plan", "risk", "phase", "analyst_replaced",
    "process", "complement", "state", "city", "case_started", "case_deadline", "activity_started", "case_sla",
    "activity_sla", "breach_home", "breach_team", "business_age", "backlog", "case_text", "comment",
]

EXPORT_SCHEMA = T.StructType([
    T.StructField(n, t) for n, t in [
        ("position", T.IntegerType()), ("case_id", T.LongType()), ("analyst", T.StringType()),
        ("customer_key", T.StringType()), ("customer_name", T.StringType()), ("plan", T.StringType()),
        ("risk", T.StringType()), ("phase", T.StringType()), ("analyst_replaced", T.StringType()),
        ("process", T.StringType()), ("complement", T.StringType()), ("state", T.StringType()),
        ("city", T.StringType()), ("case_started", T.StringType()), ("case_deadline", T.StringType()),
        ("activity_started", T.StringType()), ("case_sla", T.StringType()), ("activity_sla", T.StringType()),
        ("breach_home", T.StringType()), ("breach_team", T.StringType()), ("business_age", T.IntegerType()),
        ("backlog", T.BooleanType()), ("case_text", T.StringType()), ("comment", T.StringType()),
    ]
])


def export_rows(classified: DataFrame, cfg: Config) -> DataFrame:
    """Export rows in report order (business age descending, then case id) with formatted
    dates; ``position`` carries the order."""
    pos = number_rows(classified, [F.col("business_age").desc_nulls_last(), F.col("case_id")], name="position")
    return pos.select(
        "position", "case_id", "analyst", "customer_key", "customer_name", "plan", "risk", "phase",
        "analyst_replaced", "process", "complement", "state", "city",
        F.date_format("case_started_date", "yyyy-MM-dd").alias("case_started"),
        F.date_format("case_deadline_at", "dd/MM/yyyy HH:mm").alias("case_deadline"),
        F.date_format("activity_started_at", "dd/MM/yyyy").alias("activity_started"),
        "case_sla", "activity_sla", "breach_home", "breach_team", "business_age", "backlog", "case_text", "comment",
    )


# Text with a delimiter, quote or line break is quoted, quotes doubled; an empty text is
# written as "" and a NULL as nothing, so reading back keeps the two apart.
# White space at the ends of a text belongs to it.
CSV_FORM = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}
CSV_READ = CSV_FORM | {"multiLine": "true", "nullValue": "\u0000"}


def write_export(rows: DataFrame, path: str) -> None:
    """Writes the export as delimited text with a header, files and rows in position order
    (a range-partitioned sort, so the part files follow each other)."""
    rows.orderBy("position").write.options(**CSV_FORM).mode("errorifexists").csv(path)


def read_export(spark, path: str) -> DataFrame:
    return spark.read.options(**CSV_READ).schema(EXPORT_SCHEMA).csv(path)


def notification(export_path: str, scorecard: DataFrame, totals: DataFrame, recips: DataFrame) -> DataFrame:
    """One row holding what a notification carries: the export location, the scorecard and
    totals as JSON, and per audience the addresses and the names without an address. All
    parts are small aggregates (families, one totals row, roster-bounded recipients)."""
    card = scorecard.agg(F.to_json(F.sort_array(F.collect_list(F.struct(*scorecard.columns)))))
    tot = totals.select(F.to_json(F.struct(*totals.columns)))
    per_aud = recips.groupBy("audience").agg(
        F.sort_array(F.collect_set("email")).alias("emails"),
        F.sort_array(F.collect_set(F.when(F.col("email").isNull(), F.col("analyst_key")))).alias("missing"),
    )
    aud = per_aud.agg(F.to_json(F.sort_array(F.collect_list(F.struct("audience", "emails", "missing")))))
    return scorecard.sparkSession.range(1).select(
        F.lit(export_path).alias("export_path"), card.scalar().alias("scorecard"), tot.scalar().alias("totals"),
        aud.scalar().alias("recipients"),
    )
