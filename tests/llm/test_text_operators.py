"""Word-level operators against plain Python versions on small built rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from relata.llm.language_model import _discounts, held_out_scores, train
from relata.llm.mixing import mix_sources, mixed_documents, share_targets
from relata.llm.near_copies import drop_near_copies, near_copy_groups
from relata.llm.packing import pack_documents
from relata.llm.quality import fit_quality, score_quality
from relata.llm.repetition import repetition
from relata.llm.token_counts import BYTE_SCORE, count_tokens, piece_scores, terminal_counts
from relata.session import checkpoint_root
from tests.llm.samples import SCHEMA, WORD, documents, folded_words, sample_texts


def shingles(text):
    words = folded_words(text)
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_comparing_every_pair(spark):
    rows = documents(spark).collect()
    sets, parent = [shingles(r.text) for r in rows], list(range(len(rows)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                parent[root(i)] = root(j)
    smallest = {}
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            smallest[root(i)] = min(smallest.get(root(i), r.doc_id), r.doc_id)
    expected = Counter((r.doc_id, len(sets[i]), smallest.get(root(i))) for i, r in enumerate(rows))
    assert Counter(map(tuple, near_copy_groups(documents(spark)).collect())) == expected

    kept = Counter(r.doc_id for r in drop_near_copies(documents(spark)).collect())
    linked = [component for _, size, component in expected if size and component is not None]
    assert all(kept[component] == 1 for component in linked)
    assert sum(kept.values()) == len(set(linked)) + sum(n for (_, size, c), n in expected.items() if not size or c is None)


def test_repetition_matches_comparing_every_suffix(spark):
    expected = Counter()
    for text in sample_texts():
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i: i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i: i + 5])] > 1 for k in range(5)}
        order, longest = sorted(range(len(words)), key=lambda i: words[i:]), 0
        for a, b in zip(order, order[1:]) if covered else ():
            longest = max(longest, len(os.path.commonprefix([words[a:], words[b:]])))
        expected[(len(words), sum(map(len, words)), len(covered), longest)] += 1
    found = repetition(documents(spark).where("doc_id is not null").dropDuplicates())
    assert Counter(found.select("n_words", "word_chars", "n_repeat_words", "longest_repeat").toPandas()
                   .itertuples(index=False, name=None)) == expected
    assert found.where("repetitive and n_words = 0").isEmpty()


def test_packing_keeps_every_token_in_full_sequences(spark):
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = documents(spark).dropDuplicates()
    pieces = pack_documents(docs).toPandas()
    for doc_id, text in docs.where("doc_id is not null").select("doc_id", "text").collect():
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = [*full.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert set(own.doc_tokens) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        length = int(sequence.length.sum())
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert length <= 1024 and length & (length - 1) == 0


def test_packing_stores_no_second_copy_of_the_tokens(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(map(str, rng.integers(0, 10**6, 300))) for _ in range(300)]
    root = Path(urlparse(checkpoint_root(spark)).path)
    before = set(root.rglob("*.parquet"))
    tokens = pack_documents(documents(spark, texts)).agg({"length": "sum"}).first()[0]
    assert sum(file.stat().st_size for file in {*root.rglob("*.parquet")} - before if file.is_file()) < tokens / 5


def test_packing_mixes_sources_that_follow_each_other(spark):
    rows = [(i, f"word {i} " * 9, "web" if i < 15_000 else "books", i) for i in range(20_000)]
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA)).toPandas()
    pieces["web"] = pieces.length * (pieces.doc_id < 15_000)
    share = pieces.web.sum() / pieces.length.sum()
    whole = pieces.groupby(pieces.sequence_id.map(lambda x: x >> 32))[["web", "length"]].sum()
    assert len(whole) == 8 and abs(whole.web / whole.length - share).max() < 0.25


def test_mixture_meets_targets_and_repeats_nothing_more_than_twice(spark):
    mix = mix_sources(documents(spark), slot_words=64).toPandas()
    assert len(mix) == documents(spark).count()
    assert (mix.taken <= 2 * mix["size"]).all()
    for (target, _), rows in mix.groupby(["target", "source_size"]):
        assert abs(rows.taken.sum() - target) <= 2 * len(rows)
    assert mix_sources(documents(spark), slot_words=64).toPandas()["taken"].sum() == mix.taken.sum()
    docs = documents(spark)
    copies = mixed_documents(docs)
    assert copies.columns == docs.columns
    words = sum(len(WORD.findall(r.text or "")) for r in copies.collect())
    assert abs(words - mix.taken.sum()) <= 0.02 * mix.taken.sum()


def test_targets_stop_at_twice_the_source():
    assert share_targets({"a": 10, "b": 1000}, {"a": 1, "b": 1}, 1000) == {"a": 20.0, "b": 980.0}


def test_language_model_counts_and_beats_word_counts(spark):
    texts = ["the cat sat on the mat and the cat slept"] * 5 + ["the cat sat on a mat", None, ""]
    docs = documents(spark, texts)
    found = held_out_scores(docs, F.col("doc_id") == 5).orderBy("doc_id").collect()
    counts = Counter(w for text in texts[:5] + texts[6:] for w in [*folded_words(text), None])
    total = sum(counts.values())
    for row, text in zip(found, texts):
        tokens = [*folded_words(text), None]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0
    assert found[5].score > found[5].base_score


def test_language_model_matches_counting_every_triple(spark):
    texts = ["a b c a b d", "a b c", "b c a b", "d a b c e", "", "a c b a"]
    asked = "a b c e b zz"
    found = held_out_scores(documents(spark, [*texts, asked]), F.col("doc_id") == len(texts)).where("held_out").first()

    def triples(text):
        tokens = ["<", "<", *text.split(), ">"]
        return [*zip(tokens, tokens[1:], tokens[2:])]

    counts = [Counter(t for text in texts for t in triples(text))]
    counts += [Counter(t[1:] for t in counts[0])]
    counts += [Counter(t[1:] for t in counts[1])]

    def chance(gram):
        if not gram:
            return 1 / (len(counts[2]) + 1)
        level = counts[3 - len(gram)]
        discounts = _discounts(np.array([sum(n == k for n in level.values()) for k in (1, 2, 3, 4)]))
        after = [n for other, n in level.items() if other[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        rest = sum(discounts[min(n, 3)] for n in after)
        return (level[gram] - discounts[min(level[gram], 3)] + rest * chance(gram[1:])) / sum(after)

    assert found.score == pytest.approx(sum(math.log10(chance(t)) for t in triples(asked)))
    assert sum(chance(("a", "b", w)) for w in [*"abcde>", "unseen"]) == pytest.approx(1)


def test_language_model_stores_rare_triples_in_few_bytes(spark):
    rng = np.random.default_rng(6)
    texts = [" ".join(map(str, rng.integers(0, 2000, 1000))) for _ in range(200)]
    stored = sum(file.stat().st_size for file in Path(train(documents(spark, texts))).iterdir())
    assert stored < 16 * 200 * 1000


def test_quality_separates_held_out_texts(spark):
    good, bad = sample_texts()[12:72], ["BUY!! NOW!! " * n for n in range(5, 65)]
    rows = [(text, label) for pair in zip(good, bad) for text, label in zip(pair, (1, 0))]
    model = fit_quality(spark.createDataFrame(rows[:80], "text string, label int"))
    scored = score_quality(spark.createDataFrame(rows[80:], "text string, label int"), model).collect()
    assert all((row.score >= 0.5) == bool(row.label) for row in scored)
    odd = score_quality(documents(spark, [None, ""]), model).collect()
    assert all(0 <= row.score <= 1 for row in odd)


def test_shared_prefixes_count_like_single_words(spark):
    scores = piece_scores(os.environ["TOKENIZER_DIR"])

    def alone(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(best[s][0] + scores[word[s:end]], best[s][1] - 1) for s in range(end) if word[s:end] in scores]
            if word[end - 1] not in scores:
                size = len(word[end - 1].encode())
                options.append((best[end - 1][0] + size * BYTE_SCORE, best[end - 1][1] - size))
            best.append(max(options))
        return -best[-1][1]

    words = sorted({"▁" + w for text in sample_texts() if len(text or "") < 5000 for w in WORD.findall(text or "")})
    assert terminal_counts(words, scores) == [alone(word) for word in words]
    assert count_tokens(documents(spark, [None, "", "a a"])).select("n_words").collect() == [(0,), (0,), (2,)]


@pytest.mark.parametrize("operator", [near_copy_groups, repetition, pack_documents, mix_sources, count_tokens,
                                      drop_near_copies, mixed_documents])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, [])).count() == 0
