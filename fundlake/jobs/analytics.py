"""Fund analytics with Spark ML: peer groups by return profile, and a
classifier of next-month net outflows."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.jobs import layers
from fundlake.plans.dashboards import BAND, MIN_MONTHS
from fundlake.session import shared_dir


def _materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and cut its lineage,
    so iterative training reads stored rows instead of re-running the plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def return_profiles(fm: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Per fund: months with a return inside the band, mean monthly return,
    its standard deviation (volatility) and the latest fund type."""
    r = fm.filter(F.col("rentabilidade_mes_pct").between(*BAND))
    g = r.groupBy("cnpj_fundo").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.avg(F.col("rentabilidade_mes_pct").cast("double")).alias("mean_return"),
        F.stddev_samp(F.col("rentabilidade_mes_pct").cast("double")).alias("volatility"),
        F.max_by("tp_fundo", "ano_mes").alias("tp_fundo"),
    )
    return g.filter(F.col("n_months") >= min_months)


def cluster_funds(profiles: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """K-means on standardized (mean return, volatility); adds ``cluster``."""
    feats = VectorAssembler(inputCols=["mean_return", "volatility"], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50)
    model = Pipeline(stages=[feats, scale, km]).fit(profiles)
    return model.transform(profiles).select(
        "cnpj_fundo", "tp_fundo", "n_months", "mean_return", "volatility", F.col("cluster").cast("int")
    )


def fund_clusters_by_return_profile(spark: SparkSession, root: str) -> DataFrame:
    """Peer groups of funds by monthly return level and volatility."""
    return cluster_funds(_materialized(return_profiles(layers.fundo_mensal(spark, root))))


FLOW_FEATURES = [
    "ret", "flow_sign", "flow_mag", "log_pl", "log_holders", "months", "rate", "infl", "alpha", "prev_out",
]


def outflow_examples(fm: DataFrame) -> DataFrame:
    """One example per fund-month whose next calendar month is reported:
    current metrics and benchmarks as features, label 1 when next month's
    net flow is negative."""
    w = Window.partitionBy("cnpj_fundo").orderBy("ano_mes")
    nxt_month = F.lead("ano_mes").over(w)
    nxt_flow = F.lead("captacao_liquida_acumulada").over(w)
    flow = F.col("captacao_liquida_acumulada").cast("double")
    ex = fm.select(
        "cnpj_fundo",
        "ano_mes",
        nxt_month.alias("next_month"),
        nxt_flow.alias("next_flow"),
        F.coalesce(F.col("rentabilidade_mes_pct").cast("double"), F.lit(0.0)).alias("ret"),
        F.coalesce(F.signum(flow), F.lit(0.0)).alias("flow_sign"),
        F.coalesce(F.log1p(F.abs(flow)), F.lit(0.0)).alias("flow_mag"),
        F.coalesce(F.log1p(F.abs(F.col("vl_patrim_liq_medio").cast("double"))), F.lit(0.0)).alias("log_pl"),
        F.coalesce(F.log1p(F.col("nr_cotst_medio").cast("double")), F.lit(0.0)).alias("log_holders"),
        # Months reported so far: the stored count includes later ones.
        F.row_number().over(w).cast("double").alias("months"),
        F.coalesce(F.col("taxa_anual_bcb").cast("double"), F.lit(0.0)).alias("rate"),
        F.coalesce(F.col("acumulado_12m_ipca").cast("double"), F.lit(0.0)).alias("infl"),
        F.coalesce(F.col("alpha_selic").cast("double"), F.lit(0.0)).alias("alpha"),
        F.when(flow < 0, 1.0).otherwise(0.0).alias("prev_out"),
    )
    ex = ex.filter((F.col("next_month") == F.add_months("ano_mes", 1)) & F.col("next_flow").isNotNull())
    return ex.withColumn("label", F.when(F.col("next_flow") < 0, 1.0).otherwise(0.0))


def held_out(examples: DataFrame, test_pct: int = 20) -> tuple[DataFrame, DataFrame]:
    """Split by fund (a stable hash), so no fund is in both sets."""
    bucket = F.pmod(F.xxhash64("cnpj_fundo"), F.lit(100))
    return examples.filter(bucket >= test_pct), examples.filter(bucket < test_pct)


def train_outflow_model(train: DataFrame):
    feats = VectorAssembler(inputCols=FLOW_FEATURES, outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[feats, scale, lr]).fit(train)


def outflow_probability(model: PipelineModel) -> Column:
    """The fitted model as a plain expression of the features: tasks get numbers, not the model."""
    _, scale, lr = model.stages
    fitted = zip(FLOW_FEATURES, scale.mean.toArray().tolist(), scale.std.toArray().tolist(), lr.coefficients.toArray().tolist(), strict=True)
    margin = sum(((F.col(name) - mean) / std * weight for name, mean, std, weight in fitted if std), F.lit(lr.intercept))
    return 1 / (1 + F.exp(-margin))


def net_outflow_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of next-month net outflow per fund-month."""
    train, test = held_out(_materialized(outflow_examples(layers.fundo_mensal(spark, root))))
    model = train_outflow_model(train)
    p = outflow_probability(model)
    return test.select(
        "cnpj_fundo",
        "ano_mes",
        F.col("label").cast("int").alias("label"),
        (p > 0.5).cast("int").alias("prediction"),
        p.alias("p_outflow"),
    )
