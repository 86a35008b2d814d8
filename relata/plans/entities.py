"""Entity resolution over the extract: linked person records and trading communities.

Both are connected components computed with distributed star rounds (see
:mod:`relata.operators.graph`). Records sharing a key are linked to that key's
smallest member only, a star, never to every other member: a key held by a
third of all rows still yields one edge per row, not a quadratic number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.graph import connected_components
from relata.plans.parties import person_records
from relata.session import materialize
from relata.sources.tables import read_source


def person_emails(src: DataFrame) -> DataFrame:
    """Present persons with their normalized e-mail (lower-cased, trimmed; NULL when empty)."""
    people = person_records(src, {"dni": "Dni", "mail": "Mail"})
    mail = F.lower(F.trim("mail"))
    return people.select("dni", F.when(mail != "", mail).alias("mail")).distinct()


def link_person_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups national ids that share an e-mail, directly or through a chain, over both extracts."""
    src = read_source(spark, base_dir, "maestra").unionByName(read_source(spark, base_dir, "maestra_delta"))
    records = person_emails(src)
    ids = records.select("dni").distinct()
    with_mail = records.where(F.col("mail").isNotNull())
    hub = with_mail.groupBy("mail").agg(F.min("dni").alias("hub"))
    edges = with_mail.join(hub, "mail").select(F.col("dni").alias("src"), F.col("hub").alias("dst"))
    edges = edges.unionByName(ids.select(F.col("dni").alias("src"), F.col("dni").alias("dst")))
    groups = connected_components(edges, "src", "dst").withColumnRenamed("node", "dni") \
        .withColumnRenamed("component", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    mails = with_mail.join(groups, "dni").select("group_id", "mail").distinct().groupBy("group_id") \
        .agg(F.count(F.lit(1)).alias("emails"))
    return groups.join(sizes, "group_id").join(mails, "group_id", "left").select(
        "dni", "group_id", "group_size", F.coalesce("emails", F.lit(0)).cast("bigint").alias("emails"))


def party_key(role: str) -> F.Column:
    if role == "Publ_Empresa":
        return F.concat(F.lit("C"), F.col("Publ_Empresa_Cuit"))
    return F.concat(F.lit("P"), F.col(f"{role}_Dni").cast("string"))


def trade_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partitions buyers and sellers into communities connected through sales."""
    src = read_source(spark, base_dir)
    buyer = F.when(F.col("Cli_Dni").isNotNull(), party_key("Cli"))
    seller = F.when(F.col("Publ_Empresa_Cuit").isNotNull(), party_key("Publ_Empresa")) \
        .when(F.col("Publ_Cli_Dni").isNotNull(), party_key("Publ_Cli"))
    pairs = src.select(buyer.alias("buyer"), seller.alias("seller"))
    parties = pairs.select(F.col("buyer").alias("p")).unionByName(pairs.select(F.col("seller").alias("p"))) \
        .where(F.col("p").isNotNull()).distinct()
    links = pairs.where(F.col("buyer").isNotNull() & F.col("seller").isNotNull()).distinct()
    edges = links.select(F.col("buyer").alias("src"), F.col("seller").alias("dst")).unionByName(
        parties.select(F.col("p").alias("src"), F.col("p").alias("dst")))
    components = materialize(connected_components(edges, "src", "dst"), "components")
    sizes = materialize(components.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "sizes")
    return components.join(sizes, "component").select(F.col("node").alias("party"), "component", "size")


# ---------------------------------------------------------------- duplicate persons

SCORE_WEIGHTS = {"same_mail": 0.4, "same_name": 0.3, "same_address": 0.2, "name_similarity": 0.1}
SCORE_THRESHOLD = 0.5
BLOCKING_KEYS = (("name_key",), ("mail_key",), ("address_key",),
                 ("name_key", "mail_key"), ("name_key", "address_key"), ("mail_key", "address_key"))


def person_keys(src: DataFrame) -> DataFrame:
    """Distinct person records with their comparison keys: name, e-mail and address."""
    people = person_records(src, {"dni": "Dni", "nombre": "Nombre", "apellido": "Apeliido", "mail": "Mail",
                                  "calle": "Dom_Calle", "nro": "Nro_Calle", "piso": "Piso", "depto": "Depto"})
    mail = F.lower(F.trim("mail"))
    address = F.when(F.col("calle").isNotNull() & F.col("nro").isNotNull(), F.concat_ws(
        "|", F.lower(F.rtrim("calle")), F.col("nro").cast("string"), F.coalesce(F.col("piso").cast("string"), F.lit("")),
        F.coalesce(F.lower(F.rtrim("depto")), F.lit(""))))
    name = F.lower(F.rtrim(F.replace(F.lower(F.concat(F.col("nombre"), F.col("apellido"))), F.lit(" "), F.lit(""))))
    return people.select("dni", name.alias("name_key"), F.when(mail != "", mail).alias("mail_key"),
                         address.alias("address_key")).distinct()


def candidate_pairs(keys: DataFrame) -> DataFrame:
    """Pairs (dni, hub): each record against the smallest other national id sharing one of its keys, or two of them.

    One block per value of a key and of each two keys; every member is paired
    with the block's smallest id only, so a block of n ids yields n - 1 pairs
    rather than n * (n - 1) / 2. Two shared keys make a likely duplicate, so
    people who share two always meet in the pairs of one block.
    """
    pairs = None
    for key in BLOCKING_KEYS:
        members = keys.where(reduce(lambda x, y: x & y, [F.col(k).isNotNull() for k in key])) \
            .select("dni", F.struct(*key).alias("_k")).distinct()
        hubs = members.groupBy("_k").agg(F.min("dni").alias("hub"))
        p = members.join(hubs, "_k").where(F.col("dni") != F.col("hub")).select(
            F.col("hub").alias("dni_a"), F.col("dni").alias("dni_b"))
        pairs = p if pairs is None else pairs.unionByName(p)
    return pairs.distinct()


def score_pairs(keys: DataFrame, pairs: DataFrame) -> DataFrame:
    """Scores candidate pairs on shared e-mail, name and address and on name similarity (edit distance)."""
    a = keys.select(*[F.col(c).alias(f"a_{c}") for c in keys.columns])
    b = keys.select(*[F.col(c).alias(f"b_{c}") for c in keys.columns])
    joined = pairs.join(a, F.col("dni_a") == F.col("a_dni")).join(b, F.col("dni_b") == F.col("b_dni"))
    longest = F.greatest(F.length("a_name_key"), F.length("b_name_key"))
    similarity = F.when(longest > 0, 1 - F.levenshtein("a_name_key", "b_name_key") / longest)
    per_pair = joined.groupBy("dni_a", "dni_b").agg(
        F.max(F.coalesce(F.col("a_mail_key") == F.col("b_mail_key"), F.lit(False))).alias("same_mail"),
        F.max(F.coalesce(F.col("a_name_key") == F.col("b_name_key"), F.lit(False))).alias("same_name"),
        F.max(F.coalesce(F.col("a_address_key") == F.col("b_address_key"), F.lit(False))).alias("same_address"),
        F.coalesce(F.max(similarity), F.lit(0.0)).alias("name_similarity"))
    score = sum(F.col(c).cast("double") * w for c, w in SCORE_WEIGHTS.items())
    return per_pair.withColumn("score", score)


def detect_duplicate_persons(spark: SparkSession, base_dir: str, threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Scored candidate pairs of person records with different national ids, over both extracts.

    ``likely`` marks the pairs whose score reaches ``threshold``: a shared
    e-mail with a shared name or address, or a shared name and address.
    """
    src = read_source(spark, base_dir, "maestra").unionByName(read_source(spark, base_dir, "maestra_delta"))
    keys = person_keys(src)
    scored = score_pairs(keys, candidate_pairs(keys))
    return scored.withColumn("likely", F.col("score") >= F.lit(threshold))
