"""Text classifiers for fields the extracts leave missing or invalid.

Both jobs train a Spark ML pipeline (tokenizer, hashed term frequencies, IDF,
naive Bayes) on the rows whose label is valid and predict the
rest. Fitting is a few distributed aggregation passes; the only state that
reaches the driver is the model (one weight per hashed term and class), whose
size is fixed by the hash width and the number of classes, not by the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import fold, trimmed_length
from relata.session import materialize
from relata.sources.tables import read_source, read_table

HASH_FEATURES = 1 << 18
CATEGORY_LIMIT = 30


def text_classifier(text: str, label: str, kind: str = "multinomial") -> Pipeline:
    """Tokens (letters and digits, lower-cased), hashed TF-IDF, naive Bayes of the given kind."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol=text, outputCol="_tokens", pattern="[^\\p{L}\\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="_tf", outputCol="_features"),
        StringIndexer(inputCol=label, outputCol="_label", stringOrderType="frequencyDesc"),
        NaiveBayes(featuresCol="_features", labelCol="_label", modelType=kind, smoothing=1.0,
                   predictionCol="_prediction", probabilityCol="_probability", rawPredictionCol="_raw"),
    ])


def fit(labeled: DataFrame, text: str, label: str, kind: str = "multinomial") -> PipelineModel:
    return text_classifier(text, label, kind).fit(labeled)


def predict(model: PipelineModel, rows: DataFrame, out: str) -> DataFrame:
    """Adds ``out`` (the predicted label) and ``confidence`` (its probability)."""
    indexer = model.stages[3]
    labels = indexer.labels
    # The label indexer is part of the fitted pipeline; rows to predict carry a placeholder label.
    scored = model.transform(rows.withColumn(indexer.getInputCol(), F.lit(labels[0])))
    label_of = F.element_at(F.array(*[F.lit(v) for v in labels]), F.col("_prediction").cast("int") + 1)
    return scored.withColumn(out, label_of).withColumn(
        "confidence", F.array_max(vector_to_array("_probability"))).drop(
        "_tokens", "_tf", "_features", "_label", indexer.getInputCol(), "_prediction", "_probability", "_raw")


# ---------------------------------------------------------------- listing categories


def described_listings(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """One row per listing code: ``text`` (title and product text) and ``category``, NULL unless it is valid.

    A category is valid when all rows of the listing name the same one (folded), neither blank nor over 30 characters.
    """
    exact = rows.select(F.col("Publicacion_Cod").alias("code"), F.col("Publicacion_Descripcion").alias("title"),
                        F.col("Publicacion_Rubro_Descripcion").alias("spelling")).distinct()
    fits = F.coalesce((fold("spelling") != "") & (trimmed_length("spelling") <= CATEGORY_LIMIT), F.lit(False))
    listings = exact.groupBy("code").agg(
        F.min("title").alias("title"), F.min(fits).alias("fits"), F.min(fold("spelling")).alias("category"),
        F.max(fold("spelling")).alias("other"))
    texts = texts.groupBy(F.col("fich_cod").alias("code")).agg(F.min("fich_texto").alias("description"))
    return listings.join(texts, "code", "left").select(
        "code", F.concat_ws(" ", "title", "description").alias("text"),
        F.when(F.col("fits") & (F.col("category") == F.col("other")), F.col("category")).alias("category"))


def suggest_categories(listings: DataFrame, held_out: Column) -> DataFrame:
    """A category for every listing that is held out or has none, learned from the others.

    Returns code, held_out, category. A listing without text gets the most frequent category. Where no listing has a
    category to learn from, there is nothing to suggest and the result is empty. Categories differ much in size, and
    complement naive Bayes does not favour the large ones.
    """
    listings = materialize(listings.withColumn("held_out", held_out), "listings")
    known = listings.where(~F.col("held_out") & F.col("category").isNotNull())
    wanted = listings.where(F.col("held_out") | F.col("category").isNull()).select("code", "held_out", "text")
    if known.isEmpty():
        return wanted.where(F.lit(False)).select("code", "held_out", F.lit("").alias("category"))
    model = fit(known.select("text", F.col("category").alias("_label_value")), "text", "_label_value", "complement")
    return predict(model, wanted, "category").select("code", "held_out", "category")


def predict_listing_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggests a category for listings of both extracts whose category is missing or invalid.

    Listings whose code is divisible by 5 are held out: they get a suggestion too, to measure how good those are.
    """
    rows = read_source(spark, base_dir, "maestra").unionByName(read_source(spark, base_dir, "maestra_delta"))
    return suggest_categories(described_listings(rows, read_table(spark, base_dir, "fichas")), F.col("code") % 5 == 0)


# ---------------------------------------------------------------- rating stars


def suggest_stars(ratings: DataFrame) -> DataFrame:
    """Predicted stars for ratings whose stars are missing or outside 1-5, learned from valid ratings' text."""
    valid = F.col("cali_cantEstrellas").between(1, 5)
    labeled = ratings.where(F.coalesce(valid, F.lit(False))).select(
        F.coalesce("cali_descripcion", F.lit("")).alias("_text"),
        F.col("cali_cantEstrellas").cast("string").alias("_label_value"))
    targets = ratings.where(~F.coalesce(valid, F.lit(False))).select(
        "cali_id", "cali_cantEstrellas", "cali_descripcion", F.coalesce("cali_descripcion", F.lit("")).alias("_text"))
    predicted = predict(fit(labeled, "_text", "_label_value"), targets, "_stars")
    return predicted.select("cali_id", "cali_cantEstrellas", "cali_descripcion",
                            F.col("_stars").cast("int").alias("predicted_stars"), "confidence")


def predict_rating_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicts stars from rating text where the stars are missing or out of range."""
    return suggest_stars(read_table(spark, base_dir, "calificaciones").distinct())
