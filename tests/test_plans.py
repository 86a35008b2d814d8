"""Physical plans stay on the JVM and never pair rows wholesale or window a whole table in one task."""

from __future__ import annotations

import re

import pytest

from relata.plans import activity, entities, extract_reports, increment, quality
from relata.streaming import jobs as streaming

JOBS = {
    "quarantine_source_rows": quality.quarantine_source_rows,
    "conform_source_types": quality.conform_source_types,
    "source_null_profile": quality.source_null_profile,
    "ambiguous_address_keys": quality.ambiguous_address_keys,
    "username_collisions": quality.username_collisions,
    "conflicting_person_records": quality.conflicting_person_records,
    "company_main_category": extract_reports.company_main_category,
    "main_category_by_listings": extract_reports.main_category_by_listings,
    "category_spellings": extract_reports.category_spellings,
    "company_category_list": extract_reports.company_category_list,
    "top_companies_by_sales": extract_reports.top_companies_by_sales,
    "person_roles": extract_reports.person_roles,
    "approx_heavy_sellers": extract_reports.approx_heavy_sellers,
    "approx_price_quantiles_per_category": extract_reports.approx_price_quantiles_per_category,
    "purchase_orphans": activity.purchase_orphans,
    "client_purchase_history": activity.client_purchase_history,
    "seller_rating_summary": activity.seller_rating_summary,
    "auction_winners": activity.auction_winners,
    "seller_statistics": activity.seller_statistics,
    "listing_changes": increment.listing_changes,
    "update_client_emails": increment.update_client_emails,
    "detect_duplicate_persons": entities.detect_duplicate_persons,
    "stream_bid_leaders": streaming.stream_bid_leaders,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")
# Windows without a partition key are allowed only over the ten rows a top-k report keeps.
UNPARTITIONED_OK = {"top_companies_by_sales"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_is_jvm_only_and_bounded(spark, sf_small, name):
    plan = plan_of(JOBS[name](spark, sf_small))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line) and "windowspecdefinition(" in line and name not in UNPARTITIONED_OK:
            spec = line.split("windowspecdefinition(", 1)[1]
            assert not spec.startswith("specifiedwindowframe") and not re.match(r"[^,]* (ASC|DESC)", spec), \
                f"{name} has a window without a partition key: {line.strip()[:200]}"


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = plan_of(extract_reports.company_main_category(spark, sf_small))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "IsNotNull(Publ_Empresa_Cuit)" in scan
    assert "ReadSchema: struct<Publ_Empresa_Cuit:string,Publicacion_Rubro_Descripcion:string>" in scan


def test_migration_tables_plan_without_pairings(spark, sf_small):
    from relata.plans.migration import MigrationBuilder
    from relata.sources.tables import read_source

    m = MigrationBuilder(read_source(spark, sf_small), "2017-01-01 00:00:00", stage=False).all()
    for name, df in m.tables.items():
        plan = plan_of(df)
        for op in FORBIDDEN:
            assert op not in plan, f"{name} plans {op}"


def test_per_period_top_k_limits_rows_before_the_shuffle(spark, sf_small):
    plan = plan_of(activity.seller_statistics(spark, sf_small))
    lines = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert any("Partial" in line for line in lines) and any("Final" in line for line in lines)
