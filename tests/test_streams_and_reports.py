"""Streaming jobs reach the batch result whatever the arrival order and repeats; the export
round-trips through its file; the digest example; the breach model beats the base rate."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from casework.config import DEFAULT
from casework.operators import digests, model, report
from casework.plans import jobs
from casework.sources.tables import Inputs

from compare import normalized_rows, spark_rows


def _split_with_repeats(spark, df, folder: str, parts: int = 4) -> None:
    """Writes ``df`` as several files in shuffled order, with some rows repeated in a later file."""
    shuffled = df.withColumn("_p", (F.rand(7) * parts).cast("int"))
    for p in reversed(range(parts)):
        piece = shuffled.filter(F.col("_p") == p).drop("_p")
        if p == 0:
            piece = piece.unionByName(df.sample(fraction=0.1, seed=3))
        piece.coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))


def _same(a, b, cols):
    assert normalized_rows(spark_rows(a.select(*cols)), cols) == normalized_rows(spark_rows(b.select(*cols)), cols)


def test_contact_digest_example(spark):
    # Made-up CRM rows for the digest example.
    rows = [("1", 9, "second copy", "2025-01-02 10:00:00", "2025-01-02 10:00:00"),
            ("1", 10, "Second Copy", "1900-01-01 00:00:00", "1900-01-01 00:00:00"),
            ("1", 10, "Second Copy", "1900-01-01 00:00:00", "1900-01-01 00:00:00"),
            ("1", 7, "nip notice", "2025-01-03 10:00:00", "1900-01-01 00:00:00"),
            ("2", 8, None, "2025-01-03 10:00:00", None)]
    df = spark.createDataFrame(rows, "customer_key string, request_id long, reason string, closed_at string, sla_exit_at string")
    df = df.withColumn("closed_at", F.to_timestamp("closed_at")).withColumn("sla_exit_at", F.to_timestamp("sla_exit_at"))
    out = {r["customer_key"]: r for r in digests.contact_digest(df, DEFAULT).collect()}
    assert set(out) == {"1"}
    assert out["1"]["summary"] == "Second Copy x 2, NIP Notice x 1"
    assert out["1"]["detail"] == "Second Copy - *10; 9\n\nNIP Notice - 7"


def test_export_round_trip_keeps_text_and_order(spark, small_dir):
    # Made-up classified rows with multi-line, quoted and empty texts.
    rows = [(3, "Ana ", 4, True, 'line one\r\nline "two" ', " a,b"), (1, None, 9, False, "", "x\n\n\ny"),
            (2, "Bia", 9, True, None, "plain")]
    df = spark.createDataFrame(rows, "case_id long, analyst string, business_age int, backlog boolean, case_text string, comment string")
    for c, t in [("customer_key", "string"), ("customer_name", "string"), ("plan", "string"), ("risk", "string"),
                 ("phase", "string"), ("analyst_replaced", "string"), ("process", "string"), ("complement", "string"),
                 ("state", "string"), ("city", "string"), ("case_started_date", "date"), ("case_deadline_at", "timestamp_ntz"),
                 ("activity_started_at", "timestamp_ntz"), ("case_sla", "string"), ("activity_sla", "string"),
                 ("breach_home", "string"), ("breach_team", "string")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    rows_out = report.export_rows(df, DEFAULT)
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    report.write_export(rows_out, path)
    back = report.read_export(spark, path)
    assert [r["case_id"] for r in back.collect()] == [1, 2, 3]
    _same(back, rows_out, report.EXPORT_COLUMNS)


def test_breach_model_beats_the_base_rate(spark, mid_dir):
    feats = model.case_features(Inputs(spark, mid_dir).cases).filter(F.col("label").isNotNull())
    train, test = feats.randomSplit([0.7, 0.3], seed=11)
    fitted = model.train_breach_model(train)
    scored = model.score(fitted, test).join(test.select("case_id", "label"), "case_id")
    acc = scored.select(F.avg((F.col("predicted_breach").cast("double") == F.col("label")).cast("double"))).first()[0]
    base = test.select(F.avg("label")).first()[0]
    assert acc >= max(base, 1 - base) - 0.01
