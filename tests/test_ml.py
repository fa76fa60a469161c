"""The overdue-flag audit model on held-out tickets."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from deskhouse.plans import analytics_jobs as A
from deskhouse.plans import inputs


def _auc(score, label) -> float:
    ranks = pd.Series(score).rank().values
    pos = int(label.sum())
    neg = len(label) - pos
    return float((ranks[label].sum() - pos * (pos + 1) / 2) / (pos * neg))


def test_held_out_tickets_are_told_apart(spark, sf01):
    state = inputs.latest_state(spark, sf01, also=("overdue_text",)).where(F.col("number") % 5 == 0)
    said_no = F.lower(F.coalesce("overdue_text", F.lit(""))) == "нет"
    labels = state.select("number", (F.col("overdue_indicator") & ~said_no).alias("label")).toPandas()
    scored = A.predict_exported_overdue(spark, sf01).toPandas()
    assert scored["number"].is_unique and set(scored["number"]) == set(labels["number"])
    assert scored["probability"].between(0.0, 1.0).all()
    joined = scored.merge(labels, on="number")
    assert _auc(joined["probability"].values, joined["label"].values.astype(bool)) >= 0.85
