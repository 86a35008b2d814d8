"""Text classifiers reach high held-out accuracy on rows with a clear signal; duplicate candidates match a
brute-force pairing."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from relata.plans import entities, learning
from tests.sources import buyer, row, seller, source

# Made-up vocabulary for the tests: each category has its own words.
WORDS = {
    "Libros": ["novela", "tomo", "edición", "autor", "tapa"],
    "Deportes": ["pelota", "raqueta", "botines", "red", "pesas"],
    "Cocina": ["sartén", "olla", "cuchillo", "horno", "taza"],
}


def titles(rng, n):
    rows = []
    for i in range(n):
        category = rng.choice(sorted(WORDS))
        words = rng.sample(WORDS[category], 2) + [rng.choice(["nuevo", "usado", "grande"])]
        rows.append((i, " ".join(words).upper() if i % 7 == 0 else " ".join(words), category))
    return rows


def test_category_suggestions_are_accurate_on_held_out_listings(spark):
    rows = titles(random.Random(3), 400)
    held_out = {code: category.lower() for code, _, category in rows if code % 5 == 0}
    odd = [(9001, None, None), (9002, "algo sin categoría", "Una categoría demasiado larga para la columna"),
           (9003, "olla", "Cocina"), (9003, "olla", "Libros"), (9004, "olla", " ")]
    listings = source(spark, [row(Publicacion_Cod=code, Publicacion_Descripcion=title, Publicacion_Rubro_Descripcion=c)
                              for code, title, c in rows + odd + rows[:50]])
    texts = spark.createDataFrame([(9001, "novela de autor"), (1, None)], "fich_cod long, fich_texto string")
    described = learning.described_listings(listings, texts)
    got = learning.suggest_categories(described, F.col("code") % 5 == 0).collect()
    suggested = {r["code"]: r["category"] for r in got}
    assert len(got) == len(suggested) and set(suggested) == set(held_out) | {9001, 9002, 9003, 9004}
    assert suggested[9001] == "libros" and set(suggested.values()) <= {c.lower() for c in WORDS}
    assert sum(suggested[c] == held_out[c] for c in held_out) / len(held_out) >= 0.9


def test_nothing_is_suggested_without_a_category_to_learn_from(spark):
    rows = source(spark, [row(Publicacion_Cod=1, Publicacion_Rubro_Descripcion=None)])
    texts = spark.createDataFrame([], "fich_cod long, fich_texto string")
    assert learning.suggest_categories(learning.described_listings(rows, texts), F.col("code") % 5 == 0).count() == 0


def test_star_predictions_are_accurate_on_held_out_ratings(spark):
    rng = random.Random(5)
    vocab = {1: ["pésimo", "roto", "nunca"], 3: ["normal", "regular", "tarde"], 5: ["excelente", "genial", "rápido"]}
    rows = []
    for i in range(300):
        stars = rng.choice([1, 3, 5])
        text = " ".join(rng.choices(vocab[stars], k=4))
        rows.append((i, None if i % 6 == 0 else stars, text, stars))
    rows.append((999, 9, None, None))
    ratings = spark.createDataFrame([r[:3] for r in rows], "cali_id long, cali_cantEstrellas int, cali_descripcion string")
    truth = {i: s for i, given, _, s in rows if given is None}
    got = {r["cali_id"]: r["predicted_stars"] for r in learning.suggest_stars(ratings).collect()}
    assert 999 in got
    assert sum(got[i] == s for i, s in truth.items()) / len(truth) >= 0.9


def brute_force_pairs(records):
    """Every id paired with the smallest other id sharing a name, e-mail or address key, or the same two of them."""
    pairs = set()
    single = ("name_key", "mail_key", "address_key")
    for key in [(k,) for k in single] + list(itertools.combinations(single, 2)):
        blocks = {}
        for r in records:
            if all(r[k] is not None for k in key):
                blocks.setdefault(tuple(r[k] for k in key), set()).add(r["dni"])
        for ids in blocks.values():
            hub = min(ids)
            pairs |= {(hub, d) for d in ids if d != hub}
    return pairs


def test_candidate_pairs_match_brute_force(spark):
    # Made-up people: namesakes, a shared e-mail, a shared address, and a NULL name.
    people = [
        row(buyer(1, "Ana", "Paz"), Publicacion_Cod=1),
        row(buyer(2, "ana ", "Paz", Cli_Mail="1@mail.example"), Publicacion_Cod=2),
        row(seller(3, "Eva", "Sol", Publ_Cli_Nro_Calle=1), Publicacion_Cod=3),
        row(buyer(4, "Luz", None), Publicacion_Cod=4),
        row(buyer(5, "Ana", "Paz", Cli_Nro_Calle=77), Publicacion_Cod=5),
    ]
    keys = entities.person_keys(source(spark, people))
    got = {(r["dni_a"], r["dni_b"]) for r in entities.candidate_pairs(keys).collect()}
    assert got == brute_force_pairs([r.asDict() for r in keys.collect()])
    scored = {(r["dni_a"], r["dni_b"]): r for r in entities.score_pairs(keys, entities.candidate_pairs(keys)).collect()}
    assert scored[(1, 2)]["same_mail"] and scored[(1, 2)]["score"] >= 0.5
    assert all(a < b for a, b in itertools.chain(got))


def test_people_sharing_two_keys_meet_though_smaller_ids_hold_each(spark):
    # Made-up people: 1 has the name and 2 the address that 8 and 9 share.
    people = [
        row(buyer(1, "Ana", "Paz"), Publicacion_Cod=1),
        row(buyer(2, "Eva", "Sol", Cli_Nro_Calle=77), Publicacion_Cod=2),
        row(buyer(8, "Ana", "Paz", Cli_Nro_Calle=77), Publicacion_Cod=3),
        row(buyer(9, "Ana", "Paz", Cli_Nro_Calle=77), Publicacion_Cod=4),
    ]
    keys = entities.person_keys(source(spark, people))
    scored = {(r["dni_a"], r["dni_b"]): r["score"] for r in
              entities.score_pairs(keys, entities.candidate_pairs(keys)).collect()}
    assert scored[(8, 9)] >= entities.SCORE_THRESHOLD
