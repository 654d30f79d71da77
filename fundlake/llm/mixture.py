"""Sampling documents so that sources, languages and topics reach target shares of the tokens.

Iterative proportional fitting scales keep-probabilities per combination of source,
language and topic until the expected tokens meet each margin's target. Probabilities
stop at 1, so no document is repeated. Where groups are too small for their targets, fewer
tokens are kept in total, as many as meet all targets together. Each document is then kept
or not by a hash of its id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.common import staged, table

#: Content kinds that stand for topics: name and pattern, the first match counts.
TOPICS = {
    "licensing": "(?i:licen[cs]ed? )",
    "tables": r" \| ",
    "symbols": "[#$%&*]{3}",
    "records": "[0-9]{4}",
}
#: Shares grow less than sources do: 1 keeps the corpus's shares, 0 makes all equal.
TEMPERATURE = 0.7
#: Tokens to keep, as a share of all, at most.
KEEP = 0.8
ROUNDS = 2000
#: Targets are met if no share is further off.
NEAR = 1e-3
MARGINS = ("source", "lang", "topic")


def topic_of(text: Column) -> Column:
    kind = F.lit("prose")
    for name, pattern in reversed(TOPICS.items()):
        kind = F.when(text.rlike(pattern), name).otherwise(kind)
    return kind


def tempered_shares(cells: DataFrame, margin: str) -> DataFrame:
    """Target shares of a margin: observed shares to the power of the temperature."""
    observed = cells.groupBy(margin).agg(F.pow(F.sum("tokens").cast("double"), F.lit(TEMPERATURE)).alias("share"))
    return observed.select(margin, (F.col("share") / F.sum("share").over(Window.partitionBy(F.lit(0)))).alias("share"))


def _fit(tokens: np.ndarray, margins: list[tuple[np.ndarray, np.ndarray]], keep: float) -> tuple[np.ndarray, bool]:
    """Probabilities nearest to ``keep`` with the margins' shares, and whether they meet them.

    A margin has each cell's value and each value's share. What the limit of 1 cuts off
    a cell is remembered, so that it is only cut as far as the margins need.
    """
    total = keep * tokens.sum()
    kept, cut = np.full(len(tokens), float(keep)), np.ones(len(tokens))
    for _ in range(ROUNDS if total else 0):
        for value, share in margins:
            reached = np.bincount(value, tokens * kept, len(share))
            kept = kept * np.divide(share * total, reached, out=np.zeros(len(share)), where=reached > 0)[value]
        free = np.minimum(kept * cut, 1e9)  # targets that can't be met would let it grow for ever
        kept = np.minimum(1.0, free)
        cut = np.divide(free, kept, out=np.ones(len(kept)), where=kept > 0)
        if all(abs(np.bincount(value, tokens * kept, len(share)) / total - share).max() <= NEAR for value, share in margins):
            return kept, True
    return kept, not total


def keep_probabilities(cells: DataFrame, targets: dict[str, DataFrame], keep: float = KEEP) -> DataFrame:
    """The margins' columns of ``cells`` with ``probability`` and, for each margin, the
    ``wanted`` and ``reached`` share of the cell's value.

    ``cells`` also have ``tokens``; they are few enough for one machine. ``targets`` holds
    for each margin a table of its values and their ``share``; values without one get no
    tokens. Up to ``keep`` of the tokens stay. Targets that contradict each other at any
    total are met as nearly as they can be.
    """
    rows = cells.select(*targets, F.col("tokens").cast("double").alias("tokens")).collect()
    tokens, margins = np.array([r.tokens for r in rows], float), []
    for margin, table_of in targets.items():
        shares = {r[0]: r[1] or 0.0 for r in table_of.select(margin, "share").collect()}
        index = {v: i for i, v in enumerate(dict.fromkeys(r[margin] for r in rows))}
        share = np.array([shares.get(v, 0.0) for v in index], float)
        margins.append((np.array([index[r[margin]] for r in rows], np.int64), share / (share.sum() or 1.0)))
    kept, met = _fit(tokens, margins, keep)
    if not met:
        low, high = keep / 64, keep
        less, met = _fit(tokens, margins, low)
        if met:
            kept = less
            while high - low > keep / 500:
                middle = (low + high) / 2
                less, met = _fit(tokens, margins, middle)
                low, high, kept = (middle, high, less) if met else (low, middle, kept)
    columns = [kept]
    for value, share in margins:
        reached = np.bincount(value, tokens * kept, len(share))
        columns += [share[value], (reached / (reached.sum() or 1.0))[value]]
    names = ["probability", *(f"{margin}_{kind}" for margin in targets for kind in ("wanted", "reached"))]
    schema = ", ".join([*(f"`{c}` {kind}" for c, kind in cells.select(*targets).dtypes), *(f"`{n}` double" for n in names)])
    return cells.sparkSession.createDataFrame([(*r[:-1], *more) for r, more in zip(rows, np.column_stack(columns).tolist())], schema)


def mix_documents(documents: DataFrame, targets: dict[str, DataFrame] | None = None, keep: float = KEEP) -> DataFrame:
    """Per document its ``topic``, ``n_tokens`` (words), ``probability`` and whether it is
    ``selected``, beside the shares ``wanted`` and ``reached`` of its source, language and topic.

    Needs ``doc_id``, ``text``, ``source`` and ``lang``. A null source or language
    is a value of its own, named "unknown"; texts without words weigh nothing but are
    kept with their group's probability. Targets default to tempered shares.
    """
    text = F.coalesce("text", F.lit(""))
    known = staged(
        documents.select(
            "doc_id",
            F.coalesce("source", F.lit("unknown")).alias("source"),
            F.coalesce("lang", F.lit("unknown")).alias("lang"),
            topic_of(text).alias("topic"),
            F.expr("length(coalesce(text, '')) - length(replace(translate(coalesce(text, ''), '\n\t', '  '), ' ', '')) + int(trim(coalesce(text, '')) <> '')").cast("long").alias("n_tokens"),
        ),
        "weights",
    )
    cells = staged(known.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), "cells")
    targets = targets or {margin: tempered_shares(cells, margin) for margin in MARGINS}
    probabilities = staged(keep_probabilities(cells, targets, keep), "probabilities")
    draw = F.pmod(F.xxhash64(F.lit("mixture"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    return known.join(probabilities, list(MARGINS)).select("doc_id", *MARGINS, "n_tokens", "probability", (draw < F.col("probability")).alias("selected"), *(f"{margin}_{kind}" for margin in targets for kind in ("wanted", "reached")))


def sample_mixture(documents: DataFrame) -> DataFrame:
    """The documents that the mixture selects, all their columns unchanged."""
    chosen = mix_documents(documents).filter("selected").select("doc_id")
    return documents.join(chosen, "doc_id", "left_semi").select(*documents.columns)


def mixture_weights(spark: SparkSession, root: str) -> DataFrame:
    """Sampling decisions for all documents."""
    return mix_documents(table(spark, root, "documents"))
