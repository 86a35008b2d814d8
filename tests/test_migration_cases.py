"""Migration rules on small hand-written extracts, including the inputs that must fail."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relata.plans.marketplace import read_migration, run_migration
from relata.plans.migration import (
    MigrationBuilder,
    build_access,
    build_addresses,
    build_categories,
    build_clients,
    build_companies,
    build_listings,
    build_users,
)
from tests.sources import COMPANY, buyer, row, seller, source

AS_OF = "2017-01-01 00:00:00"


def users_of(spark, rows):
    _, roles, _ = build_access(spark)
    return build_users(source(spark, rows), roles, AS_OF)


def test_empty_source_gives_seeds_and_admin_only(spark, scratch):
    summary = {r["table"]: r["rows"] for r in run_migration(source(spark, []), scratch, AS_OF).collect()}
    assert summary["Funcionalidad"] == 10 and summary["Rol"] == 3 and summary["FuncionalidadRol"] == 12
    assert summary["Usuario"] == 1
    assert all(summary[t] == 0 for t in summary if t not in ("Funcionalidad", "Rol", "FuncionalidadRol", "Usuario"))


def test_grants(spark):
    _, _, grants = build_access(spark)
    got = sorted((r[0], r[1]) for r in grants.collect())
    assert got == sorted([(f, 1) for f in range(1, 11)] + [(6, 2), (5, 3)])


def test_same_person_as_buyer_and_seller_is_one_user_address_and_client(spark):
    person = dict(buyer(20000001, "Ana", "Paz"), **seller(20000001, "Ana", "Paz"))
    rows = [row(person, Publicacion_Cod=5)]
    src = source(spark, rows)
    users = users_of(spark, rows)
    addresses = build_addresses(src)
    assert users.where(F.col("usua_idRol") == 2).count() == 1
    assert addresses.count() == 1
    assert build_clients(src, users, addresses, AS_OF).count() == 1


def test_user_ids_follow_batch_then_folded_username(spark):
    rows = [row(COMPANY), row(buyer(2, "Zoe", "Alba")), row(buyer(3, "ana", "bravo"))]
    got = [(r["usua_id"], r["usua_username"], r["usua_idRol"]) for r in users_of(spark, rows).orderBy("usua_id").collect()]
    assert got == [(1, "admin", 1), (2, "Acme N7", 3), (3, "anabravo", 2), (4, "zoealba", 2)]


def test_usernames_equal_when_folded_are_one_user_with_smallest_spelling(spark):
    rows = [row(COMPANY, Publ_Empresa_Razon_Social="ACME"), row(COMPANY, Publ_Empresa_Razon_Social="Acme ")]
    companies = users_of(spark, rows).where(F.col("usua_idRol") == 3).collect()
    assert [r["usua_username"] for r in companies] == ["ACME"]


def test_floor_and_postal_code_are_swapped(spark):
    addresses = build_addresses(source(spark, [row(COMPANY)])).collect()
    assert addresses[0]["domi_piso"] == 1425 and addresses[0]["domi_codPostal"] == "3"


def test_blank_postal_code_becomes_zero(spark):
    addresses = build_addresses(source(spark, [row(COMPANY, Publ_Empresa_Cod_Postal="")])).collect()
    assert addresses[0]["domi_piso"] == 0


def test_postal_code_with_letters_fails(spark):
    with pytest.raises(Exception):
        build_addresses(source(spark, [row(COMPANY, Publ_Empresa_Cod_Postal="C1043")])).collect()


def test_two_apartments_at_one_street_and_number_make_the_lookup_fail(spark):
    rows = [row(buyer(7, "Ana", "Paz", Cli_Depto="A", Cli_Nro_Calle=100)),
            row(buyer(8, "Eva", "Sol", Cli_Depto="B", Cli_Nro_Calle=100), Publicacion_Cod=2)]
    src = source(spark, rows)
    users, addresses = users_of(spark, rows), build_addresses(src)
    assert addresses.count() == 2
    with pytest.raises(Exception, match="ambiguous"):
        build_clients(src, users, addresses, AS_OF).collect()


def test_person_with_null_street_has_no_address_id(spark):
    rows = [row(buyer(9, "Ana", "Paz", Cli_Dom_Calle=None))]
    src = source(spark, rows)
    clients = build_clients(src, users_of(spark, rows), build_addresses(src), AS_OF).collect()
    assert clients[0]["clie_idDomicilio"] is None


def test_two_ids_with_the_same_name_share_one_user(spark):
    rows = [row(buyer(11, "Ana", "Paz")), row(buyer(12, "Ana", "Paz", Cli_Nro_Calle=55))]
    src = source(spark, rows)
    clients = build_clients(src, users_of(spark, rows), build_addresses(src), AS_OF).collect()
    assert len(clients) == 2 and len({c["clie_idUsuario"] for c in clients}) == 1


def test_one_id_with_two_mails_breaks_the_client_key(spark, scratch):
    rows = [row(buyer(13, "Ana", "Paz")), row(buyer(13, "Ana", "Paz", Cli_Mail="otro@mail.example"))]
    summary = {r["table"]: r for r in run_migration(source(spark, rows), scratch, AS_OF).collect()}
    assert summary["Cliente"]["violations"] == 2 and not summary["Cliente"]["written"]


def test_null_last_name_fails_the_username_rule(spark, scratch):
    rows = [row(buyer(14, "Ana", None))]
    summary = {r["table"]: r for r in run_migration(source(spark, rows), scratch, AS_OF).collect()}
    assert summary["Usuario"]["violations"] == 1 and not summary["Usuario"]["written"]


def test_username_over_thirty_characters_is_a_violation(spark, scratch):
    rows = [row(buyer(15, "Maximiliano Bartolome", "De Los Santos Iturralde"))]
    summary = {r["table"]: r for r in run_migration(source(spark, rows), scratch, AS_OF).collect()}
    assert summary["Usuario"]["violations"] == 1


def test_main_category_counts_rows_not_listings(spark):
    rows = [row(COMPANY, Publicacion_Cod=1, Publicacion_Rubro_Descripcion="X")] * 5 + [
        row(COMPANY, Publicacion_Cod=2, Publicacion_Rubro_Descripcion="Y"),
        row(COMPANY, Publicacion_Cod=3, Publicacion_Rubro_Descripcion="Y")]
    src = source(spark, rows)
    companies = build_companies(src, users_of(spark, rows), build_addresses(src)).collect()
    assert companies[0]["empr_rubroPrincipal"] == "X"


def test_main_category_tie_goes_to_smallest_folded_value(spark):
    rows = [row(COMPANY, Publicacion_Cod=1, Publicacion_Rubro_Descripcion="y"),
            row(COMPANY, Publicacion_Cod=2, Publicacion_Rubro_Descripcion="X"),
            row(COMPANY, Publicacion_Cod=3, Publicacion_Rubro_Descripcion=None)]
    src = source(spark, rows)
    companies = build_companies(src, users_of(spark, rows), build_addresses(src)).collect()
    assert companies[0]["empr_rubroPrincipal"] == "X"


def test_tax_id_without_legal_name_breaks_company_user(spark, scratch):
    rows = [row(COMPANY, Publ_Empresa_Razon_Social=None)]
    summary = {r["table"]: r for r in run_migration(source(spark, rows), scratch, AS_OF).collect()}
    assert summary["Empresa"]["violations"] == 1 and summary["Publicacion"]["violations"] == 1


def test_legal_name_without_tax_id_makes_a_user_only(spark):
    rows = [row(COMPANY, Publ_Empresa_Cuit=None)]
    m = MigrationBuilder(source(spark, rows), AS_OF, stage=False)
    assert m["Usuario"].where(F.col("usua_idRol") == 3).count() == 1
    assert m["Empresa"].count() == 0 and m["Publicacion"].count() == 0


def test_listing_sold_by_a_person_is_left_out_but_its_tier_and_category_load(spark):
    rows = [row(seller(16, "Ana", "Paz"), Publicacion_Rubro_Descripcion="Libros")]
    m = MigrationBuilder(source(spark, rows), AS_OF, stage=False)
    assert m["Publicacion"].count() == 0
    assert m["Visibilidad"].count() == 1 and m["Rubro"].count() == 1


def test_null_type_and_status_recode_to_auction_and_zero(spark):
    rows = [row(COMPANY, Publicacion_Tipo=None, Publicacion_Estado=None)]
    src = source(spark, rows)
    listing = build_listings(src, users_of(spark, rows), build_categories(src)).first()
    assert listing["publ_tipo"] == 2 and listing["publ_estado"] == 0


def test_null_tier_or_category_is_a_violation(spark, scratch):
    rows = [row(COMPANY, Publicacion_Visibilidad_Cod=None), row(COMPANY, Publicacion_Cod=2,
                                                                  Publicacion_Rubro_Descripcion=None)]
    summary = {r["table"]: r for r in run_migration(source(spark, rows), scratch, AS_OF).collect()}
    assert summary["Visibilidad"]["violations"] >= 1 and summary["Publicacion"]["violations"] == 2


def test_category_spellings_fold_into_one(spark):
    rows = [row(COMPANY, Publicacion_Cod=1, Publicacion_Rubro_Descripcion="Libros"),
            row(COMPANY, Publicacion_Cod=2, Publicacion_Rubro_Descripcion="LIBROS ")]
    categories = build_categories(source(spark, rows)).collect()
    assert [c["rubr_descripcionCorta"] for c in categories] == ["LIBROS "]


def test_bad_input_writes_nothing_and_keeps_earlier_output(spark, scratch):
    good = [row(COMPANY), row(buyer(17, "Ana", "Paz"), Publicacion_Cod=2)]
    assert all(r["written"] for r in run_migration(source(spark, good), scratch, AS_OF).collect())
    before = sorted(map(tuple, read_migration(spark, scratch)["Usuario"].collect()))
    bad = good + [row(buyer(18, "Eva", None), Publicacion_Cod=3)]
    assert not any(r["written"] for r in run_migration(source(spark, bad), scratch, AS_OF).collect())
    assert sorted(map(tuple, read_migration(spark, scratch)["Usuario"].collect())) == before


def test_rerun_and_repeated_rows_give_identical_tables(spark, scratch, tmp_path):
    rows = [row(COMPANY), row(buyer(19, "Ana", "Paz"), Publicacion_Cod=2), row(seller(21, "Eva", "Sol"), Publicacion_Cod=3)]
    first = str(tmp_path / "first")
    run_migration(source(spark, rows), first, AS_OF).collect()
    run_migration(source(spark, rows + rows), scratch, AS_OF).collect()
    run_migration(source(spark, rows + rows), scratch, AS_OF).collect()
    a, b = read_migration(spark, first), read_migration(spark, scratch)
    for name in a.tables:
        assert sorted(map(tuple, a[name].collect())) == sorted(map(tuple, b[name].collect())), name


def test_rerun_replaces_a_broken_earlier_output(spark, tmp_path):
    rows = [row(COMPANY), row(buyer(22, "Ana", "Paz"), Publicacion_Cod=2)]
    clean = str(tmp_path / "clean")
    run_migration(source(spark, rows), clean, AS_OF).collect()
    broken = tmp_path / "broken"
    (broken / "Usuario").mkdir(parents=True)
    # Made-up debris for the test: a truncated file where a table used to be, and a half-written table.
    (broken / "Usuario" / "part-00000.parquet").write_bytes(b"not parquet")
    source(spark, rows[:1]).write.parquet(str(broken / "Domicilio"))
    summary = run_migration(source(spark, rows), str(broken), AS_OF).collect()
    assert all(r["written"] for r in summary)
    a, b = read_migration(spark, clean), read_migration(spark, str(broken))
    for name in a.tables:
        assert sorted(map(tuple, a[name].collect())) == sorted(map(tuple, b[name].collect())), name
