"""The vote's rows are joined once, not again for every step of the search."""

from __future__ import annotations

import pytest

from paddock.plans import neighbours


@pytest.mark.parametrize("job", [neighbours.knn_vote, neighbours.neighbour_vote_ties])
def test_rows_are_joined_once(spark, sf0001, monkeypatch, job):
    joined, explanatory_rows = [], neighbours.explanatory_rows
    monkeypatch.setattr(neighbours, "explanatory_rows", lambda *args: joined.append(args) or explanatory_rows(*args))
    assert job(spark, sf0001).count() > 0
    assert len(joined) == 1
