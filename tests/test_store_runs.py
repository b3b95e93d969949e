"""Runs of the table store: stopped loads, daily loads, concurrent commits, repairs and publications."""

from __future__ import annotations

import datetime as dt

import pytest

from feedwatch.plans import daily, publication


def test_a_publication_replaces_the_last_as_a_whole(spark, tmp_path):
    root = str(tmp_path)
    assert publication.published(spark, root) == {}
    publication.publish(spark, {"a": spark.range(3), "b": spark.range(4)}, root)
    opened = publication.published(spark, root)
    # The next one is stopped before its last table is written, so nobody sees it.
    with pytest.raises(Exception):
        publication.publish(spark, {"a": spark.range(9), "b": spark.range(1).selectExpr("raise_error('x') AS id")}, root)
    assert {n: t.count() for n, t in publication.published(spark, root).items()} == {"a": 3, "b": 4}
    publication.publish(spark, {"a": spark.range(5), "c": spark.range(4).where("id > 9")}, root)
    now = publication.published(spark, root)
    assert {n: t.count() for n, t in now.items()} == {"a": 5, "c": 0} and now["c"].columns == ["id"]
    assert {n: t.count() for n, t in opened.items()} == {"a": 3, "b": 4}
