"""Data-quality jobs over a landing root."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.text import strip_key
from fundlake.jobs import layers, refresh
from fundlake.quality import checks
from fundlake.quality.rules import freshness_rules, model_rules
from fundlake.schemas import EXCLUSIVE_FLAGS, OPERATING_STATUSES
from fundlake.sources import landing

# Evaluation time of the freshness check: two days after the scheduled run.
FRESHNESS_AS_OF = dt.datetime(2026, 1, 12, 13, 0)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts in the required and key columns of the silver fund-day table."""
    cols = ["cnpj_fundo", "dt_comptc", "tp_fundo", "vl_quota", "captc_dia", "captacao_liquida", "nr_cotst"]
    return checks.check_not_null(layers.informe_diario(spark, root), cols)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Registry keys on more than one line of the same snapshot."""
    lines = landing.registry_lines(spark, root).withColumn("cnpj_fundo", strip_key("cnpj_fundo"))
    return (
        lines.filter(F.col("cnpj_fundo").isNotNull())
        .groupBy("snapshot_date", "cnpj_fundo")
        .agg(F.count_distinct("line_no").alias("n_lines"))
        .filter(F.col("n_lines") >= 2)
    )


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Fund status (error) and exclusive-fund flag (warning) outside their sets."""
    rules = [
        checks.AcceptedValues("sit", tuple(OPERATING_STATUSES), checks.ERROR),
        checks.AcceptedValues("fundo_exclusivo", tuple(EXCLUSIVE_FLAGS), checks.WARN),
    ]
    return checks.check_accepted_values(layers.fundos(spark, root), rules)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Fund-day keys without a fund in the silver fund dimension (a warning)."""
    return checks.check_relationships(layers.informe_diario(spark, root), layers.fundos(spark, root), "cnpj_fundo")


def check_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Newest load of each bronze source against its limits."""
    rules = freshness_rules()
    b = layers.bronze_series(spark, root)
    sources = [
        (rules["selic_daily"], b.filter(F.col("series") == "SELIC")),
        (rules["ipca_monthly"], b.filter(F.col("series") == "IPCA")),
        (rules["ptax_daily"], b.filter(F.col("series") == "PTAX")),
        (rules["cadastro"], layers.bronze_registry(spark, root)),
    ]
    return checks.check_freshness(sources, FRESHNESS_AS_OF)


def stored_quality(spark: SparkSession, layout: refresh.Layout) -> DataFrame:
    """All declared rules evaluated on the nine models as stored."""
    return checks.quality_report(spark, refresh.stored_models(spark, layout), model_rules())


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the nine models, then evaluate all declared rules on them."""
    return stored_quality(spark, refresh.refresh_all(spark, root))
