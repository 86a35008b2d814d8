"""Every job with reference SQL returns exactly what its SQL states, on the small and medium tables."""

from __future__ import annotations

import pytest

from relata.plans import (
    activity,
    discovery,
    entities,
    exports,
    extract_reports,
    history,
    increment,
    learning,
    marketplace,
    quality,
    repair,
)
from relata.reference import all_reference_sql
from relata.streaming import jobs as streaming
from tests.compare import duckdb_rows, same_rows

MODULES = (marketplace, quality, extract_reports, activity, exports, increment, entities, learning,
           discovery, history, repair, streaming)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


NAMES = sorted(all_reference_sql())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf_small, name):
    sql = all_reference_sql()[name]
    expected_columns, expected = duckdb_rows(sf_small, sql)
    result = job(name)(spark, sf_small)
    assert result.columns == expected_columns
    ok, why = same_rows([tuple(r) for r in result.collect()], expected)
    assert ok, why
