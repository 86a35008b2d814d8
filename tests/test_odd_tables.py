"""On the odd tables (NULLs, repeated rows, repeated keys) every job matches its reference SQL, or fails
where its rule says an ambiguous lookup or a conflicting delta must fail the job."""

from __future__ import annotations

import pytest

from relata.reference import all_reference_sql
from tests.compare import duckdb_rows, same_rows
from tests.test_reference_sql import job

# Jobs that build the migrated clients or companies meet a street and number shared by two addresses in
# these tables; upsert_listings meets a listing code with two versions in the later extract.
MUST_FAIL = {
    "migrate_all": "ambiguous", "rerun_migration": "ambiguous", "migrate_clients": "ambiguous",
    "migrate_companies": "ambiguous", "check_primary_keys": "ambiguous", "check_foreign_keys": "ambiguous",
    "check_not_null": "ambiguous", "check_lengths": "ambiguous", "cluster_lookup_tables": "ambiguous",
    "listings_with_company": "ambiguous", "load_purchases": "ambiguous", "load_bids": "ambiguous",
    "load_ratings": "ambiguous", "load_invoices": "ambiguous", "load_invoice_lines": "ambiguous",
    "load_application_exports": "ambiguous", "upsert_listings": "several versions",
    "update_client_emails": "ambiguous", "refresh_main_categories": "ambiguous",
}


@pytest.mark.parametrize("name", sorted(all_reference_sql()))
def test_job_on_odd_tables(spark, odd_dir, name):
    if name in MUST_FAIL:
        with pytest.raises(Exception, match=MUST_FAIL[name]):
            job(name)(spark, odd_dir).collect()
        return
    columns, expected = duckdb_rows(odd_dir, all_reference_sql()[name])
    result = job(name)(spark, odd_dir)
    assert result.columns == columns
    ok, why = same_rows([tuple(r) for r in result.collect()], expected)
    assert ok, why
