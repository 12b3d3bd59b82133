"""Jobs over payment transactions: validation, quarantine and per-customer totals.

A transaction is invalid when its customer id is blank (NULL, empty, or only
Unicode white space) or its amount is NULL or not positive; the first broken
rule is kept. NaN is not at most 0, so a NaN amount passes, and padded ids are
kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcalls.functions import columns as C
from sparkcalls.operators.filters import validate
from sparkcalls.operators.latest import drop_redelivered
from sparkcalls.operators.metrics import metrics_by
from sparkcalls.operators.sinks import write_split
from sparkcalls.session import new_work_dir
from sparkcalls.sources.tables import payments as read_payments

PAYMENT_COLUMNS = ["txn_id", "customer_id", "amount", "created_at"]


def payment_rules() -> list:
    """The payment rules, in the order they are checked."""
    return [
        (C.is_blank("customer_id"), "blank_customer_id"),
        (F.col("amount").isNull() | (F.col("amount") <= 0), "amount_not_positive"),
    ]


def label_payments(payments: DataFrame, strict: bool = False) -> DataFrame:
    """Unique transactions plus ``error``; with ``strict`` the job fails at the first invalid one."""
    unique = drop_redelivered(payments.select(*PAYMENT_COLUMNS), ["txn_id"])
    return validate(unique, payment_rules(), strict=strict)


def payment_validation(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Split unique payments into a clean and a quarantine table; returns all labelled rows."""
    out = output_dir or new_work_dir(spark, "payment_validation")
    split = write_split(label_payments(read_payments(spark, tables_dir), strict=strict), out)
    return split.all_rows(spark).select(*PAYMENT_COLUMNS, "error")


def payment_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and rejected transactions by reason per UTC creation date."""
    labelled = label_payments(read_payments(spark, tables_dir))
    labelled = labelled.withColumn("created_date", C.utc_date("created_at")).withColumn(
        "outcome", F.coalesce("error", F.lit("valid"))
    )
    return metrics_by(labelled, ["created_date", "outcome"], {"txns": F.count(F.lit(1))})


def customer_valid_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, total amount, first and last time of valid payments per customer id."""
    valid = label_payments(read_payments(spark, tables_dir)).where(F.col("error").isNull())
    return metrics_by(
        valid,
        ["customer_id"],
        {
            "txns": F.count(F.lit(1)),
            "total_amount": F.sum("amount"),
            "first_at": F.min("created_at"),
            "last_at": F.max("created_at"),
        },
    )


# ------------------------------------------- the same results in SQL (DuckDB)
# White space as Unicode defines it: ASCII white space, VT, NEL and the separators.

_PAYMENT_LABELS_SQL = r"""
SELECT txn_id, customer_id, amount, created_at,
       CASE WHEN customer_id IS NULL OR regexp_full_match(customer_id, '[\s\x{0B}\x{85}\p{Z}]*')
              THEN 'blank_customer_id'
            WHEN amount IS NULL OR amount <= 0 THEN 'amount_not_positive' END AS error
FROM (SELECT DISTINCT ON (txn_id) * FROM payments)"""

PAYMENT_VALIDATION_SQL = _PAYMENT_LABELS_SQL

PAYMENT_ERROR_SUMMARY_SQL = f"""
SELECT CAST(make_timestamp(epoch_us(created_at)) AS DATE) AS created_date,
       coalesce(error, 'valid') AS outcome, count(*) AS txns
FROM ({_PAYMENT_LABELS_SQL}) GROUP BY 1, 2"""

CUSTOMER_VALID_TOTALS_SQL = f"""
SELECT customer_id, count(*) AS txns, sum(amount) AS total_amount,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM ({_PAYMENT_LABELS_SQL}) WHERE error IS NULL GROUP BY customer_id"""
