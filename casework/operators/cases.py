"""Case status decoding and case-level summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions.text import strip_zeros
from casework.functions.times import is_sentinel, is_set, null_if_sentinel
from casework.sources.tables import dim


def case_flags(ended="ended_at", cancelled="cancelled_at"):
    """The three-valued ``is_open`` and ``is_cancelled`` flags as columns.

    ``is_open`` is true when both times are the sentinel, false when either is a real time,
    and NULL otherwise: a true NULL is neither open nor closed.
    """
    ended, cancelled = F.col(ended), F.col(cancelled)
    is_open = (
        F.when(is_sentinel(ended) & is_sentinel(cancelled), True)
        .when(is_set(ended) | is_set(cancelled), False)
        .otherwise(F.lit(None).cast("boolean"))
    )
    is_cancelled = F.when(cancelled.isNull(), F.lit(None).cast("boolean")).otherwise(~is_sentinel(cancelled))
    return {"is_open": is_open, "is_cancelled": is_cancelled}


def open_cases(cases: DataFrame) -> DataFrame:
    """Decodes each case's sentinel end and cancellation times into open and cancelled flags
    and sentinel-free times."""
    flags = case_flags()
    return cases.select(
        "case_id",
        flags["is_open"].alias("is_open"),
        flags["is_cancelled"].alias("is_cancelled"),
        null_if_sentinel("ended_at").alias("ended_at_clean"),
        null_if_sentinel("cancelled_at").alias("cancelled_at_clean"),
    )


def open_case_ids(cases: DataFrame) -> DataFrame:
    """Ids of cases whose ``is_open`` flag is true."""
    return open_cases(cases).filter(F.col("is_open")).select("case_id")


def ledger_stale_rows(ledger: DataFrame, cases: DataFrame) -> DataFrame:
    """Ledger rows whose case is no longer open, with why: missing, cancelled, closed or
    unknown (a NULL time makes the state unknown). Such rows stop counting as load."""
    status = open_cases(cases).select("case_id", "is_open", "is_cancelled", F.lit(True).alias("_known"))
    j = ledger.select("case_id", "analyst", "route_group").join(status, "case_id", "left")
    state = (
        F.when(F.col("_known").isNull(), "MISSING")
        .when(F.col("is_cancelled"), "CANCELLED")
        .when(~F.col("is_open"), "CLOSED")
        .when(F.col("is_open").isNull(), "UNKNOWN")
    )
    return j.filter(F.col("is_open").isNull() | ~F.col("is_open")).select(
        "case_id", "analyst", "route_group", state.alias("state")
    )


def monthly_case_intake(cases: DataFrame, processes: DataFrame) -> DataFrame:
    """Cases started per header process and month ('MM-yyyy'), with cancelled and still-open
    counts."""
    j = cases.select("case_id", "process_id", F.date_format("started_at", "MM-yyyy").alias("month"),
                     *[c.alias(n) for n, c in case_flags().items()])
    agg = j.groupBy("process_id", "month").agg(
        F.count_distinct("case_id").alias("cases"),
        F.count_distinct(F.when(F.col("is_cancelled"), F.col("case_id"))).alias("cancelled"),
        F.count_distinct(F.when(F.col("is_open"), F.col("case_id"))).alias("still_open"),
    )
    names = dim(processes.select("process_id", "process"))
    return agg.join(names, "process_id", "left").select(
        "process_id", "month", "process", "cases", "cancelled", "still_open"
    )


def customer_of_case(cases: DataFrame) -> DataFrame:
    """Non-cancelled cases with a customer key, keyed by the key without leading zeros."""
    return cases.filter(F.col("customer_key").isNotNull() & is_sentinel("cancelled_at")).select(
        "case_id", "process_id", "started_at", "ended_at",
        strip_zeros("customer_key").alias("customer"),
        case_flags()["is_open"].alias("is_open"),
    )


def repeat_customers(cases: DataFrame) -> DataFrame:
    """Customers with two or more non-cancelled cases, keys matched regardless of leading
    zeros."""
    agg = customer_of_case(cases).groupBy("customer").agg(
        F.count_distinct("case_id").alias("n_cases"),
        F.count_distinct(F.when(F.col("is_open"), F.col("case_id"))).alias("n_open"),
        F.count_distinct("process_id").alias("n_processes"),
        F.min("started_at").alias("first_started"),
        F.max("started_at").alias("last_started"),
    )
    return agg.filter(F.col("n_cases") >= 2)

