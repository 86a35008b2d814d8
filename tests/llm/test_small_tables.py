"""No row, one row and two rows over more partitions than rows; repeated queries; mixes; and the whole chain of stages."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from relata.llm.mixing import mix_sources, mixed_documents
from relata.llm.near_copies import drop_near_copies, near_copy_groups
from relata.llm.packing import pack_documents
from relata.llm.top_k import top_k
from tests.llm.samples import documents, folded_words, sample_texts

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
SAME = "one two three four five six seven eight"


@needs_tokenizer
@pytest.mark.parametrize("texts", [[], ["one two"], ["one two", "three"]])
def test_few_documents_are_packed(spark, texts):
    found = pack_documents(documents(spark, texts).repartition(8)).collect()
    assert Counter(row.doc_id for row in found if row.start == 0) == Counter(range(len(texts)))


@needs_tokenizer
def test_tables_of_sources_start_no_python_workers_of_their_own(spark, monkeypatch):
    table = documents(spark)
    expected = table.count()

    def parallelize(*args, **kwargs):
        raise AssertionError("a list of rows is sent through Python workers")

    monkeypatch.setattr(type(spark.sparkContext), "parallelize", parallelize)
    assert pack_documents(table).where("start = 0").count() == expected
    assert mix_sources(table, slot_words=64).count() == expected


@pytest.mark.parametrize("texts", [[], [SAME], [SAME, SAME + " nine"]])
def test_few_documents_are_compared(spark, texts):
    found = near_copy_groups(documents(spark, texts).repartition(8)).collect()
    assert [row.component_id for row in found] == [0] * len(texts)
    assert drop_near_copies(documents(spark, texts)).count() == min(len(texts), 1)


def test_search_without_vectors_or_queries_finds_nothing(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "vec_id long, embedding array<double>")
    assert top_k(table, F.lit(False)).count() == 0
    assert top_k(table.limit(0), F.lit(True)).count() == 0


def test_a_repeated_query_keeps_all_its_partners(spark):
    rows = [(0, [9.0, 9.0])] * 4 + [(i, [1.0, i / 64]) for i in range(1, 31)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = top_k(table, F.col("vec_id") == 0, k=20).orderBy("rank").collect()
    assert [row.vec_id for row in found] == list(range(30, 10, -1))


def test_every_word_of_a_document_lies_in_one_slot(spark):
    table = documents(spark, [" ".join(["word"] * n) for n in (49, 1, 16, 32, 200)]).withColumn("source", F.lit("web"))
    for slot_words in (1, 7, 16, 4096):
        for row in mix_sources(table, share=1.0, slot_words=slot_words).collect():
            assert row.taken == row["size"] == sum(piece.n for piece in row.pieces)


def test_mixed_rows_keep_their_texts_and_all_columns(spark):
    table = documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"]).withColumn("id", F.lit("clash"))
    texts = dict(enumerate(sample_texts()))
    mixed = mixed_documents(table).collect()
    whole = [row for row in mixed if row.text == texts[row.doc_id]]
    cut = [row for row in mixed if row.text != texts[row.doc_id]]
    assert mixed[0].asDict().keys() == set(table.columns) and len(cut) <= 3 < len(whole)
    assert all(texts[row.doc_id].startswith(row.text) for row in cut)


def test_mixed_rows_hold_the_words_that_the_mix_takes(spark):
    table = documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    taken = {row.doc_id: row.taken for row in mix_sources(table).collect()}
    found = Counter()
    for row in mixed_documents(table).collect():
        found[row.doc_id] += len(folded_words(row.text))
    assert {i: n for i, n in found.items() if n} == {i: n for i, n in taken.items() if n}
