"""Learned fund analytics on rows made up for the tests."""

import datetime as dt
import random

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fundlake.jobs import analytics
from tests.test_dashboards import MONTHS, _month


def test_outflows_that_persist_are_predicted(spark):
    # Three of four months repeat the sign of the month before.
    rng, rows = random.Random(7), []
    for fund in range(150):
        sign = rng.choice((-1, 1))
        for month in range(24):
            sign *= rng.choice((1, 1, 1, -1))
            rows.append(_month(str(fund), dt.date(2022 + month // 12, month % 12 + 1, 1), "FI", None, str(rng.randint(-5, 5)), str(sign * rng.randint(1, 99)), "1", n=24))
    examples = analytics.outflow_examples(spark.createDataFrame(rows, MONTHS))
    assert examples.filter("ano_mes = '2022-01-01'").agg(F.max("months")).first()[0] == 1
    train, test = analytics.held_out(examples)
    model = analytics.train_outflow_model(train)
    scored = model.transform(test)
    right, share = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")), F.avg("label")).first()
    assert right > max(share, 1 - share) + 0.1
    plain = scored.select(analytics.outflow_probability(model).alias("p"), vector_to_array("probability")[1].alias("want"))
    assert plain.filter("abs(p - want) > 1e-9").isEmpty()
    assert "UDF" not in test.select(analytics.outflow_probability(model))._jdf.queryExecution().toString()


def test_calm_and_restless_funds_form_groups(spark):
    rows = [(str(i), "FI", 12, *((1.0 + i / 1000, 0.1) if i % 2 else (3.0 + i / 1000, 9.0))) for i in range(40)]
    profiles = spark.createDataFrame(rows, "cnpj_fundo string, tp_fundo string, n_months long, mean_return double, volatility double")
    groups = {r.cnpj_fundo: r.cluster for r in analytics.cluster_funds(profiles, k=2).collect()}
    assert {groups[str(i)] for i in range(1, 40, 2)} != {groups[str(i)] for i in range(0, 40, 2)}
    assert len(set(groups.values())) == 2
