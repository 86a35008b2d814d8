"""Fill-in-the-middle, repeated lines and token alignment against plain Python versions on small built rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from relata.llm import perfect_hash
from relata.llm.alignment import align_tokenizers, last_of_group, weigh_links
from relata.llm.fill_in_middle import fill_in_middle, restored_text, unit_ends
from relata.llm.jobs import document_fill_in_middle, document_line_repeats, document_token_groups
from relata.llm.repeated_lines import drop_repeated_lines
from tests.llm.samples import documents, sample_texts

ODD = ["holds <P> already", "<S>", "a<M>b", "ends with <", "<S", "S> and P> and <", "é\r\n\x0b x", "𝒳y z", "ab" * 4000 + "1"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def stored(spark, folder, texts):
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{folder}/documents.parquet")
    return folder


def by_hand(doc_id, text):
    ends = [m.end() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i: 8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(ends), "plain", None, None, sha(text), sha(text)
    a, b = sorted([0, *ends][x % (len(ends) + 1)] for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(ends), "spm", a, b - a, sha(f"<S>{suffix}<P>{prefix}<M>{middle}"), sha(text)
    return len(ends), "psm", a, b - a, sha(f"<P>{prefix}<S>{suffix}<M>{middle}"), sha(text)


def test_every_text_is_cut_rearranged_and_restored(spark, scratch):
    texts = [*sample_texts(), *ODD]
    found = {row.doc_id: tuple(row)[1:] for row in document_fill_in_middle(spark, stored(spark, scratch, texts)).collect()}
    assert found == {i: by_hand(i, text or "") for i, text in enumerate(texts)}
    assert {form for _, form, *_ in found.values()} == {"plain", "psm", "spm"}


def test_windows_do_not_cut_runs_of_letters():
    for text in ("abc1def  gh", "x" * 50, "", "1" * 20 + "ab"):
        assert all(unit_ends(text, window) == unit_ends(text) for window in (1, 2, 7))


def test_columns_named_like_the_added_ones_are_replaced(spark):
    table = documents(spark, ["one two", None]).withColumn("form", F.lit(7)).withColumn("_id", F.lit("x"))
    assert fill_in_middle(table).where("form = 'psm' or form = 'spm' or form = 'plain'").count() == 2
    assert fill_in_middle(table.limit(0)).count() == 0
    again = drop_repeated_lines(table.withColumn("n_lines", F.lit("many")))
    assert dict(again.dtypes)["n_lines"] == "bigint" and again.count() == 2
    assert fill_in_middle(table).withColumn("whole", restored_text()).where("doc_id = 0").first().whole == "one two"


def without_repeats(texts):
    """Number of lines, dropped lines and remaining text of every document."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\t\n\x0b\f\r "))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


LINES = ["Shared line one\nown line of the first\n\nSHARED LINE ONE ", "\tshared line one\r\nshort\nown line of the second",
         "short\nshared line one", "shared line one", "shared line one\n", "\n\nshared line one\n\nshared line one\nend", None, "",
         "\n", "éééééééééé\néééé", "ÉÉÉÉÉÉÉÉÉÉ\néééééééééé\n", "éééééé éé\nééééééé éé\n", "x éééééé éé\nééééééé éé"]


def test_lines_stay_in_the_first_document_alone(spark, scratch):
    texts = [*LINES, *(f"{t}\ncommon to all of them\n{i}" for i, t in enumerate(sample_texts()))]
    table = documents(spark, texts).where("doc_id is not null").dropDuplicates(["doc_id"]).repartition(5)
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(table).collect()}
    assert found == without_repeats(texts)
    digests = {r.doc_id: r.kept_sha256 for r in document_line_repeats(spark, stored(spark, scratch, texts)).collect()}
    assert digests == {i: sha(kept) for i, (_, _, kept) in without_repeats(texts).items()}


def test_repeated_rows_and_missing_ids_are_one_document(spark):
    rows = [(5, "a line of some length"), (5, "a line of some length"), (None, "a line of some length\nanother long line"),
            (None, "another long line")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.doc_id, r.text) for r in drop_repeated_lines(table).collect())
    assert found == Counter([(5, rows[0][1])] * 2 + [(None, "another long line")] * 2)
    assert drop_repeated_lines(table.limit(0)).count() == 0


def test_a_perfect_hash_gives_every_key_its_own_place():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 1000, 50_000):
        keys, checks = (rng.integers(0, most, n).astype(np.uint64) for most in (max(n // 2, 1), 2**63))
        index = perfect_hash.build(keys, checks)
        assert sorted(perfect_hash.places(index, keys, checks)) == list(range(n))
        assert len(index) * 64 <= 6 * n + 4000


def alignments(texts):
    """Token groups of every text by comparing all byte offsets, with both libraries' own encoders."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    table = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in table} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in table)}
    out = []
    for text in texts:
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        a_bytes = [bytes(table[c] for c in one.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(other.id_to_piece, b))]
        if not text or b"".join(b_bytes) != (" " + text).encode():
            out.append((0, 0, [], []))
            continue
        a_ends, b_ends = np.cumsum([*map(len, a_bytes)]).tolist(), np.cumsum([*map(len, b_bytes)]).tolist()
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            x, y = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            links.append((a[x - 1], b[y - 1]))
            i, j = x, y
        out.append((len(a), len(b), groups, links))
    return out


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_groups_match_comparing_all_offsets(spark, scratch):
    texts = [text[:3000] if text else text for text in sample_texts()]
    texts += [*ODD[:-1], "has ▁ in it", " ", "   lead", "tail  ", "a\x00b", "tab\t\tand\n\n\nfeeds ", "<unk></s> <0x41>", "naïve ﬁ 漢字 😀"]
    expected = alignments(texts)
    counts = Counter(pair for *_, links in expected for pair in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = {r.doc_id: tuple(r)[1:] for r in document_token_groups(spark, stored(spark, scratch, texts)).collect()}
    assert rows == {i: (a, b, len(groups), len(links), sum(counts[p] == best[p[1]] for p in links),
                        sum(counts[p] for p in links), sha(";".join(groups)) if groups else "")
                    for i, (a, b, groups, links) in enumerate(expected)}


def test_pointers_lead_to_the_last_token_of_a_long_group():
    a, b = np.arange(2, 2001, 2), np.append(np.arange(1, 2000, 2), 2000)
    assert set(last_of_group(a, b).tolist()) == {len(a) + len(b) - 1}
    assert last_of_group(a, a).tolist() == [*range(len(a), 2 * len(a))] * 2


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_no_rows_and_repeated_rows_are_aligned(spark):
    table = documents(spark, ["same text"]).repartition(8)
    both = table.unionByName(table)
    assert [r.count_sum for r in weigh_links(align_tokenizers(both)).collect()] == [4, 4]
    assert weigh_links(align_tokenizers(table.limit(0))).count() == 0
