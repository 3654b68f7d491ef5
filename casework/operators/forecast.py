"""Forecast of the daily case intake per process, with its error on the latest weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.config import Config
from casework.functions.times import is_sentinel, today
from casework.sources.tables import dim

#: Days whose trend is carried on, in whole weeks.
TREND_DAYS = 84
#: The forecast is tested on so many days before the clock.
TEST_DAYS = 28
#: Cases within the trend's days at which a process's own trend weighs as much as the common one.
OWN_TREND_CASES = 500
#: Cases by which each weekday is drawn towards the mean day.
EVEN_WEEKDAY_CASES = 100


def _line(cases: Column, moment: Column, ahead: Column) -> Column:
    """The straight line through the daily counts of the last ``span`` days, ``ahead`` days on. The number
    of cases and the sum of their days, counted back from the forecast's start, determine it."""
    span = F.col("span")
    center = -(span + 1) / 2
    slope = F.coalesce(F.try_divide(moment - center * cases, span * (span * span - 1) / 12), F.lit(0.0))
    return cases / span + slope * (ahead - center)


def intake_forecast(cases: DataFrame, processes: DataFrame, cfg: Config, days: int = 14) -> DataFrame:
    """Expected new cases per header process on each of the next ``days`` days, and the mean squared
    errors of the same method and of a constant mean on the last ``TEST_DAYS`` days.

    A process follows its own trend as far as it has enough cases, and else its share of the common
    trend; weekdays that bring more cases than others are raised. Days without cases count zero.
    After one count per process and day, all work is on a few thousand rows.
    """
    start = F.to_date("started_at")
    counts = cases.filter(~is_sentinel("started_at") & (start < today(cfg))).groupBy("process_id", start.alias("day")).agg(
        F.count("*").alias("n"))
    first = counts.agg(F.min("day")).scalar()
    tested = F.date_sub(today(cfg), TEST_DAYS)
    history = F.datediff("since", first)
    # Forecasts start on two days: the clock's and the first day of the test.
    learned = counts.withColumn("since", F.explode(F.array(tested, today(cfg)))).filter("day < since").withColumns({
        "history": history, "span": F.when(history < 7, history).otherwise(F.least(F.lit(TREND_DAYS), history - history % 7)),
        "back": F.datediff("day", "since")})
    recent = F.when(F.col("back") >= -F.col("span"), F.col("n")).otherwise(0)
    common = Window.partitionBy("since")
    rates = learned.groupBy("since", "process_id", "history", "span").agg(
        F.sum("n").alias("every"), F.sum(recent).alias("cases"), F.sum(recent * F.col("back")).alias("moment")).withColumns(
        {f"all_{c}": F.sum(c).over(common) for c in ("every", "cases", "moment")})
    weekdays = learned.groupBy("since", F.weekday("day").alias("weekday")).agg(F.sum(recent).alias("on_weekday"))

    ahead = F.when(F.col("since") == today(cfg), days).otherwise(TEST_DAYS)
    wanted = counts.select("process_id").distinct().withColumn("since", F.explode(F.array(tested, today(cfg)))).withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), ahead - 1))).withColumn("day", F.expr("date_add(since, ahead)")).withColumn(
        "weekday", F.weekday("day"))
    own = F.col("cases") / (F.col("cases") + OWN_TREND_CASES)
    share = (F.col("every") + F.col("cases")) / (F.col("all_every") + F.col("all_cases"))
    factor = (F.coalesce("on_weekday", F.lit(0)) + EVEN_WEEKDAY_CASES) / (F.col("all_cases") / 7 + EVEN_WEEKDAY_CASES)
    level = own * _line(F.col("cases"), F.col("moment"), F.col("ahead")) + (1 - own) * share * _line(
        F.col("all_cases"), F.col("all_moment"), F.col("ahead"))
    forecasts = wanted.join(rates, ["since", "process_id"], "left").join(weekdays, ["since", "weekday"], "left").select(
        "process_id", "since", "day", F.greatest(level * factor, F.lit(0.0)).alias("expected"),
        F.coalesce(F.col("every") / F.col("history"), F.lit(0.0)).alias("mean"))

    def error(guess: str) -> Column:
        return F.avg(F.pow(F.col(guess) - F.coalesce("n", F.lit(0)), F.lit(2)))

    errors = forecasts.filter(F.col("since") == tested).join(counts, ["process_id", "day"], "left").groupBy("process_id").agg(
        error("expected").alias("test_error"), error("mean").alias("naive_error"))
    return forecasts.filter(F.col("since") == today(cfg)).join(errors, "process_id").join(
        dim(processes.select("process_id", "process")), "process_id", "left").select(
        "process_id", "day", "process", "expected", "test_error", "naive_error")
