"""Each export load stores its records, and those it sets aside with their reason."""

from __future__ import annotations

import pytest

from relata.plans import exports


@pytest.mark.parametrize("load, source, table", [
    (exports.load_purchases, "compras", "Compra"), (exports.load_bids, "ofertas", "Oferta"),
    (exports.load_ratings, "calificaciones", "Calificacion"), (exports.load_invoice_lines, "factura_items", "ItemFactura"),
])
def test_records_are_stored_or_quarantined(spark, sf_small, tmp_path, load, source, table):
    loaded = load(spark, sf_small, out_dir=str(tmp_path)).count()
    assert spark.read.parquet(str(tmp_path / table)).count() == loaded
    aside = spark.read.parquet(str(tmp_path / "quarantine")).where(f"source = '{source}'")
    assert aside.where("reason IS NULL").isEmpty()
    assert loaded + aside.count() == spark.read.parquet(f"{sf_small}/{source}.parquet").distinct().count()
