"""Feature table and model jobs on the smallest tables: shapes, ranges and round trips."""

from __future__ import annotations

import math

import pytest

from paddock.plans import  sampling


def test_oversample_balances_classes(spark, sf0001):
    counts = {r["label"]: r["count"] for r in sampling.random_oversample(spark, sf0001)
              .groupBy("label").count().collect()}
    assert len(set(counts.values())) == 1
