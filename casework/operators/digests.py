"""Customer digests: CRM requests and earlier cases summarized per customer.

A digest lists, per label, how many distinct items a customer has and which ones (open ones
starred), labels ordered by count descending then label. Items are de-duplicated per
(customer, label, item) with a partial aggregate before any list is built, and the lists
are built per (customer, label) first, so the per-customer step only joins short lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.config import Config
from casework.functions.text import first_token, pad_key, strip_zeros, title_label
from casework.functions.times import is_sentinel
from casework.operators.cases import customer_of_case
from casework.sources.tables import dim

#: Between the lines of a CRM digest.
CONTACT_LINES = "\n\n"


def digest(items: DataFrame, key: str, line_sep: str) -> DataFrame:
    """``items``: (key, label, item text, starred). Returns (key, summary, detail)."""
    per_item = items.groupBy(key, "label", "item").agg(F.max("starred").alias("starred"))
    shown = F.when(F.col("starred"), F.concat(F.lit("*"), F.col("item"))).otherwise(F.col("item"))
    per_label = per_item.groupBy(key, "label").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(shown)).alias("ids")
    )
    entry = F.struct(
        (-F.col("n")).alias("neg_n"), F.col("label").alias("label"),
        F.concat(F.col("label"), F.lit(" x "), F.col("n").cast("string")).alias("item"),
        F.concat(F.col("label"), F.lit(" - "), F.array_join("ids", "; ")).alias("line"),
    )
    per_key = per_label.groupBy(key).agg(F.sort_array(F.collect_list(entry)).alias("_e"))
    return per_key.select(
        key,
        F.array_join(F.transform("_e", lambda e: e["item"]), ", ").alias("summary"),
        F.array_join(F.transform("_e", lambda e: e["line"]), line_sep).alias("detail"),
    )


def reason_label(c, cfg: Config) -> Column:
    return title_label(c, cfg.label_acronyms)


def contact_reason_labels(contacts: DataFrame, cfg: Config) -> DataFrame:
    """Display label of each free-typed CRM reason, with distinct requests (of rows with a
    customer) and distinct raw spellings per label."""
    c = contacts.filter(F.col("reason").isNotNull()).withColumn("label", reason_label("reason", cfg))
    return c.groupBy("label").agg(
        F.count_distinct(F.when(F.col("customer_key").isNotNull(), F.col("request_id"))).alias("n_requests"),
        F.count_distinct("reason").alias("n_spellings"),
    )


def contact_items(contacts: DataFrame, cfg: Config, only_keys: DataFrame | None = None) -> DataFrame:
    """CRM requests as digest items: customer_key, label, item and whether it is starred."""
    c = contacts.filter(F.col("customer_key").isNotNull() & F.col("reason").isNotNull())
    if only_keys is not None:
        c = c.join(only_keys.select("customer_key").distinct(), "customer_key", "left_semi")
    starred = F.coalesce(is_sentinel("closed_at") & is_sentinel("sla_exit_at"), F.lit(False))
    return c.select(
        "customer_key", reason_label("reason", cfg).alias("label"),
        F.col("request_id").cast("string").alias("item"), starred.alias("starred"),
    )


def contact_digest(contacts: DataFrame, cfg: Config, only_keys: DataFrame | None = None) -> DataFrame:
    """Per raw customer key: 'Label x n' summary and 'Label - ids' detail of CRM requests,
    lines separated by a blank line; a request is starred when both its close and SLA-exit
    times are the sentinel. ``only_keys`` limits the work to those customers."""
    return digest(contact_items(contacts, cfg, only_keys), "customer_key", CONTACT_LINES)


def case_items(cases: DataFrame, processes: DataFrame, cfg: Config,
               only_customers: DataFrame | None = None) -> DataFrame:
    """Non-cancelled cases as digest items: customer (key without leading zeros), label, item and
    whether it is starred. Cases whose process has no name give none."""
    c = customer_of_case(cases)
    if only_customers is not None:
        c = c.join(only_customers.select("customer").distinct(), "customer", "left_semi")
    names = dim(processes.select("process_id", reason_label("process", cfg).alias("label")))
    return c.join(names, "process_id").filter(F.col("label").isNotNull()).select(
        "customer", "label", F.col("case_id").cast("string").alias("item"),
        F.coalesce(is_sentinel("ended_at"), F.lit(False)).alias("starred"),
    )


def case_history_digest(cases: DataFrame, processes: DataFrame, cfg: Config,
                        only_customers: DataFrame | None = None) -> DataFrame:
    """Per customer (key without leading zeros): digests of their non-cancelled cases by
    header process label, open cases starred, lines separated by one newline."""
    return digest(case_items(cases, processes, cfg, only_customers), "customer", "\n")


def label_marks(items: DataFrame, key: str, cfg: Config) -> DataFrame:
    """What the labels of a customer's digest tell about risk, without listing any item: whether
    one mentions litigation, and how many lines begin with each word (lower-cased)."""
    lines = items.select(key, "label").distinct().select(
        key, F.upper("label").contains(cfg.litigation_word).alias("litigation"),
        F.explode(F.split("label", "\n")).alias("line"))
    words = lines.groupBy(key, F.lower(first_token("line")).alias("word")).agg(
        F.max("litigation").alias("litigation"), F.count(F.lit(1)).alias("n"))
    return words.groupBy(key).agg(
        F.max("litigation").alias("litigation"),
        F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("lines"))


def customer_key_match(cases: DataFrame, customers: DataFrame) -> DataFrame:
    """Each case's raw customer key resolved to a customer ignoring leading zeros: the
    stripped and 9-padded forms, and the smallest customer key with the same stripped form."""
    keyed = cases.filter(F.col("customer_key").isNotNull()).select(
        "case_id", strip_zeros("customer_key").alias("key_stripped")
    )
    cust = customers.filter(F.col("customer_key").isNotNull()).groupBy(
        strip_zeros("customer_key").alias("key_stripped")
    ).agg(F.min("customer_key").alias("customer_key_matched"))
    return keyed.join(cust, "key_stripped", "left").select(
        "case_id", "key_stripped", pad_key(F.col("key_stripped")).alias("key_padded"), "customer_key_matched"
    )
