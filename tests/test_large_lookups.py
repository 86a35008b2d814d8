"""Lookups in large tables are shuffled, so a job with many of them does not gather each table on the driver."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relata.operators import joins
from relata.plans.increment import apply_emails
from relata.plans.series import emails_to_change
from relata.session import materialize


@pytest.mark.parametrize("limit, strategy", [(2, "SortMergeJoin"), (3, "BroadcastHashJoin")])
def test_only_small_tables_are_broadcast(spark, monkeypatch, limit, strategy):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit, raising=False)
    rows = spark.createDataFrame([(1,), (2,), (9,), (None,)], "id long")
    table = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "key long, value string")
    found = [joins.lookup_key(rows, table, [("id", "key")], "value", "out"),
             joins.resolve_unique(rows, table, "id", "key", "value", "out"),
             joins.flag_known(rows, "id", table, "key", "out")]
    for df, missing in zip(found, (None, None, False)):
        assert strategy in df._jdf.queryExecution().sparkPlan().toString()
        expected = {1: "a", 2: "b", 9: None, None: None} if missing is None else {1: True, 2: True, 9: False, None: False}
        assert {r.id: r.out for r in df.collect()} == expected


def test_later_extracts_do_not_gather_whole_tables(spark):
    # Written tables have a known size, which is small enough for a broadcast.
    clients = materialize(spark.createDataFrame([("1", "a"), ("2", "b"), ("3", None)], "clie_documento string, clie_mail string"))
    extract = materialize(spark.createDataFrame(
        [(1, "a", 2, "new"), (9, "c", None, None), (3, "first", None, None)],
        "Cli_Dni long, Cli_Mail string, Publ_Cli_Dni long, Publ_Cli_Mail string"))
    changes = emails_to_change(clients, extract)
    updated = apply_emails(clients, changes)
    others = updated.withColumn("clie_documento", F.concat(F.lit("1"), "clie_documento"))
    both = joins.append_missing(clients, others, ["clie_documento"])
    for df in (changes, updated, both):
        assert "BroadcastHashJoin" not in df._jdf.queryExecution().sparkPlan().toString()
    assert sorted(map(tuple, changes.collect())) == [(2, "new"), (3, "first")]
    assert sorted(map(tuple, updated.collect())) == [("1", "a"), ("2", "new"), ("3", "first")]
    assert both.count() == 6
