"""Jobs that apply the operators to whole tables. Each takes a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.alignment import align_tokenizers, weigh_links
from relata.llm.fill_in_middle import fill_in_middle, restored_text
from relata.llm.language_model import held_out_scores
from relata.llm.mixing import mix_sources
from relata.llm.near_copies import near_copy_groups
from relata.llm.packing import pack_documents
from relata.llm.page_text import extract_pages
from relata.llm.personal_data import default_tagger, find_personal_data
from relata.llm.quality import fit_quality, labelled_sample, score_quality
from relata.llm.repeated_lines import drop_repeated_lines
from relata.llm.repetition import repetition
from relata.llm.token_counts import count_tokens
from relata.llm.top_k import top_k
from relata.session import materialize

GOOD_ENOUGH = 0.3


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A stable fold number for each document id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a classifier that has seen no label of fold 0 of 5."""
    docs, held_out = _table(spark, base_dir, "documents").select("doc_id", "text"), _fold(5) == 0
    model = fit_quality(labelled_sample(docs, _table(spark, base_dir, "labels"), ~held_out))
    return score_quality(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                                             (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece, with a checksum of its token ids."""
    return pack_documents(_table(spark, base_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_pages(_table(spark, base_dir, "pages")).select("page_id", "url", "text",
                                                                  F.length("text").cast("long").alias("n_chars"))


def document_repetition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measure repetition in every document and keep those that are long enough and not repetitive."""
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return repetition(_table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & ~F.col("repetitive")).alias("kept"), "longest_repeat")


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents by shared word shingles."""
    return near_copy_groups(_table(spark, base_dir, "documents"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find personal data in every document; spans are written as kind:start:end."""
    found = find_personal_data(_table(spark, base_dir, "documents").select("doc_id", "text"), default_tagger())
    joined = lambda spans: F.expr(f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))")
    counts = [F.expr(f"cast(size(filter(exact, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(joined("exact"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count the tokens of every document under a unigram vocabulary."""
    return count_tokens(_table(spark, base_dir, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth vector among all vectors."""
    return top_k(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return mix_sources(_table(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a language model that has not seen fold 2 of 7."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return held_out_scores(docs, _fold(7) == 2).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens",
                                                       "base_score", "score", "perplexity")


def document_token_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Align two tokenizers on every document and weigh each link by how often its pair of ids is linked anywhere."""
    aligned = align_tokenizers(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links")
    return weigh_links(materialize(aligned, "aligned")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_line_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take the lines out of every document that an earlier one has, and give a checksum of what stays."""
    return drop_repeated_lines(_table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "most_holders")


def document_fill_in_middle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training, with checksums of the output and of what it restores."""
    return fill_in_middle(_table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"))
