"""Data-quality suite and per-row quarantine for silver transactions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Currencies silver may carry, as ISO 4217 codes.
ALLOWED_CURRENCIES = ("USD", "EUR", "GBP", "JPY", "CAD", "AUD", "CHF", "BRL", "INR")

# An event id: 'evt-' then 36 lower-case hex digits or hyphens.
EVENT_ID_PATTERN = r"^evt-[0-9a-f-]{36}\z"


@dataclass(frozen=True)
class Rule:
    """A row rule: ``test`` true means the row passes; NULL counts as broken."""

    name: str
    test: Column


def row_rules() -> list[Rule]:
    """Rules each silver row must meet to stay out of quarantine."""
    return [
        Rule("amount_non_negative", (F.col("amount") >= 0) & ~F.isnan("amount") & (F.abs("amount") != F.lit(float("inf")))),
        Rule("currency_allowed", F.col("currency").isin(*ALLOWED_CURRENCIES)),
        Rule("currency_present", F.col("currency").isNotNull()),
        Rule("event_id_pattern", F.col("event_id").rlike(EVENT_ID_PATTERN)),
    ]


def broken_rules(rules: list[Rule]) -> Column:
    """Sorted names of the rules a row breaks; a NULL test counts as broken."""
    named = sorted(rules, key=lambda r: r.name)
    return F.array_compact(F.array(*[F.when(~F.coalesce(r.test, F.lit(False)), F.lit(r.name)) for r in named]))


def quarantine_split(silver: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Silver rows with the rules each breaks and whether it is quarantined."""
    flagged = silver.withColumn("broken_rules", broken_rules(rules or row_rules()))
    return flagged.withColumn("quarantined", F.size("broken_rules") > 0)


def quality_report(silver: DataFrame) -> DataFrame:
    """One row per suite rule: observed value and pass or fail, from one pass.

    Shares of an empty set are NULL (``try_divide``) and fail.
    """
    n = F.count(F.lit(1))
    with_currency = F.count("currency")
    def share(part):
        return F.try_divide(part, n)

    observed = silver.agg(
        n.cast("double").alias("size"),
        share(with_currency).alias("completeness_currency"),
        share(F.count_distinct("event_id")).alias("uniqueness_event_id"),
        share(F.count_if(F.col("amount") >= 0)).alias("range_amount"),
        F.try_divide(F.count_if(F.col("currency").isin(*ALLOWED_CURRENCIES)), with_currency).alias("allowed_currency"),
        share(F.count_if(F.col("event_id").rlike(EVENT_ID_PATTERN))).alias("pattern_event_id"),
    )
    long = observed.unpivot([], list(observed.columns), "rule", "observed")
    passed = (
        F.when(F.col("rule") == "size", F.col("observed") > 0)
        .when(F.col("rule") == "completeness_currency", F.col("observed") >= 0.99)
        .otherwise(F.col("observed") == 1.0)
    )
    return long.select("rule", F.col("observed").cast("double").alias("observed"), F.coalesce(passed, F.lit(False)).alias("passed"))


def failed_rule_alerts(report: DataFrame, source: str = "quality") -> DataFrame:
    """One warning alert per failed rule of a stored report (with
    ``run_time``); the id is derived from the rule and the run time."""
    stamp = F.date_format("run_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return report.filter(~F.col("passed")).select(
        F.sha2(F.concat_ws("|", F.col("rule"), stamp), 256).alias("alert_id"),
        F.lit("warning").alias("severity"),
        F.concat(F.lit("quality rule failed: "), F.col("rule"), F.lit(" observed "), F.col("observed").cast("string")).alias("message"),
        stamp.alias("timestamp"),
        F.lit(source).alias("source"),
    )
