"""An interpolated modified Kneser-Ney model of three words, counted in Spark and read from memory-mapped arrays.

Words are folded to lower case (A-Z) and every text closes with an end token. A first job counts the words and numbers them,
frequent ones first, so that numbers stay small and compress well. Then triples are counted in partitions by their first two
words, so each partition knows all that follows these, and pairs in partitions by their second word, so each knows the number of
different words before it. Scoring tasks map the stored arrays and share their pages with all other tasks of their machine.

Every triple and pair is stored. A perfect hash gives each its place, where 32 bits tell it from those that were never seen;
so an unseen one counts as seen with a chance of 2**-32. The folder must be one that all machines have mounted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.llm import mapped, packed, perfect_hash
from relata.llm.words import Spans, mix, per_text, text_blocks, words

TOKENS_AT_ONCE = 4_000_000
SCORED_BYTES = 4 << 20
END = np.uint64(0xD6E8FEB86659FD93)
#: Numbers of words start at twice the number of partitions; the place before a text and unknown words come first.
BEGIN, FIRST_RANK = 0, 2
_HALF = np.uint64(32)


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Partition of a hash; it never falls as the hash rises."""
    return ((hashes >> _HALF) * np.uint64(parts)) >> _HALF


def _both(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Two numbered words as one number."""
    return first.astype(np.uint64) << _HALF | second


def _name(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit name for two numbered words in a row; different ones have different names."""
    return mix(_both(first, second))


def _with_ends(found: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end token, and where each text begins."""
    return np.insert(found.hash, found.offsets[1:], END), found.offsets + np.arange(len(found.offsets))


def _before(token: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The token before each one of its text."""
    before = np.append(np.uint32(BEGIN), token[:-1])[: len(token)]
    before[offsets[:-1]] = BEGIN
    return before


def _totals(keys: list[np.ndarray], *values: np.ndarray) -> list[np.ndarray]:
    """Sums of the values for each distinct combination of keys, in ascending order of the first key."""
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    sums = [np.add.reduceat(value[order].astype(np.int64), first) if len(first) else value[:0].astype(np.int64)
            for value in values]
    return [*(key[first] for key in keys), *sums]


def _send(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with its numbers compressed byte by byte: first the lowest byte of each, then the next."""
    order = np.argsort(part.astype(np.uint16) if part.max(initial=0) < 1 << 16 else part, kind="stable")
    ids, first = np.unique(part[order], return_index=True)
    edges = [*zip(first, np.append(first[1:], len(part)))]
    arrays = [pa.array(ids.astype(np.int32)), pa.array([b - a for a, b in edges], pa.int64())]
    for values in columns.values():
        planes = (values[order[a:b]].view(np.uint8).reshape(b - a, -1).T.tobytes() for a, b in edges)
        arrays.append(pa.array([pa.compress(x, "zstd", asbytes=True) for x in planes], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["part", "n", *columns])


def _sent(**columns: type) -> str:
    return "part int, n long, " + ", ".join(f"{name} binary" for name in columns)


def _receive(batches: Iterator[pa.RecordBatch], **columns: type) -> tuple[int, list[np.ndarray]]:
    """The part of this task, -1 without rows, and all numbers that were sent to it, column by column."""
    part, found = -1, [[np.zeros(0, kind)] for kind in columns.values()]
    for batch in batches:
        for row in zip(*(batch.column(name) for name in ("part", "n", *columns))):
            part, n = row[0].as_py(), row[1].as_py()
            for column, kind, data in zip(found, columns.values(), row[2:]):
                size = np.dtype(kind).itemsize
                planes = np.frombuffer(pa.decompress(data.as_buffer(), n * size, "zstd"), np.uint8).reshape(size, n)
                column.append(np.ascontiguousarray(planes.T).view(kind).ravel())
    return part, [np.concatenate(column) for column in found]


def _print(keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """What tells a stored key from others that the perfect hash sends to its place."""
    return (mix(keys * np.uint64(3) + checks) >> _HALF).astype(np.uint32)


def _follower(word: np.ndarray) -> np.ndarray:
    """A second name for a word."""
    return mix(word.astype(np.uint64) + END)


def _coded(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of some columns, and the place among them of each row."""
    order, rows = np.lexsort(columns), np.stack(columns, 1)
    rows = rows[order]
    new = np.append(True, (rows[1:] != rows[:-1]).any(1))[: len(rows)]
    codes = np.empty(len(rows), np.min_scalar_type(int(new.sum())))
    codes[order] = np.cumsum(new) - 1
    return rows[new], codes


def _table(name: str, keys: np.ndarray, checks: np.ndarray, *values: np.ndarray, **others: np.ndarray
           ) -> dict[str, np.ndarray]:
    """Arrays to store for distinct keys and checks: their index, and in its order their prints, values and others."""
    index = perfect_hash.build(keys, checks)
    order = np.argsort(perfect_hash.places(index, keys, checks))
    out = {"index": index, "print": _print(keys, checks)[order]} | {k: x[order] for k, x in others.items()}
    if values:
        out["rows"], out["codes"] = _coded(*(x[order] for x in values))
    return {f"{name}_{k}": x for k, x in out.items()}


def _by_count(name: str, keys: np.ndarray, checks: np.ndarray, total: np.ndarray, *others: np.ndarray
              ) -> dict[str, np.ndarray]:
    """Two tables: keys with a total of 1 need no numbers."""
    once = total == 1
    return _table(f"{name}_once", keys[once], checks[once]) | _table(
        name, keys[~once], checks[~once], *(x[~once] for x in (total, *others)))


def _followed(owner: np.ndarray, times: np.ndarray) -> list[np.ndarray]:
    """For each distinct owner: its total, and how many of its followers were counted once, twice and more often."""
    return _totals([owner], times, times == 1, times == 2, times > 2)


def _spectrum(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def _discounts(spectrum: np.ndarray) -> np.ndarray:
    """What a count of 0, 1, 2 and 3 or more gives up (Chen and Goodman, 1999)."""
    n = np.maximum(spectrum.astype(float), 0.5)
    share = n[0] / (n[0] + 2 * n[1])
    raw = np.array([1 - 2 * share * n[1] / n[0], 2 - 3 * share * n[2] / n[1], 3 - 4 * share * n[3] / n[2]])
    return np.append(0.0, np.clip(raw, 0.05, [0.95, 1.9, 2.85]))


class Vocabulary:
    """The numbered words of a folder. A word's number tells its partition and its rank there."""

    def __init__(self, folder: str, parts: int) -> None:
        self.parts, self.arrays = parts, mapped.stored(folder)
        self.tokens, self.words = (int(sum(x[i] for x in self.arrays.get("sizes", {}).values())) for i in (0, 1))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word; all unknown ones share one."""
        names, place = np.unique(hashes, return_inverse=True)
        out = np.full(len(names), self.parts, np.uint32)
        edges = np.searchsorted(_part(names, self.parts), np.arange(self.parts + 1, dtype=np.uint64))
        for part, stored in self.arrays.get("word", {}).items():
            asked = names[edges[part]: edges[part + 1]]
            at = np.minimum(np.searchsorted(stored, asked), len(stored) - 1)
            known = np.flatnonzero(stored[at] == asked)
            out[edges[part] + known] = self.arrays["rank"][part][at[known]] * np.uint32(self.parts) + np.uint32(part)
        return out[place]


def _count_words(texts: DataFrame, text: str, folder: str, parts: int) -> None:
    """Store all words and their counts, each partition's most frequent first."""
    kinds = {"word": np.uint64, "times": np.int64}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64), np.zeros(0, np.int64)]
        for batch in batches:
            for block in text_blocks(batch.column(text)):
                names, times = np.unique(_with_ends(words(block, fold=True))[0], return_counts=True)
                held = [np.append(x, y) for x, y in zip(held, (names, times))]
                if len(held[0]) > TOKENS_AT_ONCE:
                    held = _totals(held[:1], held[1])
                    if len(held[0]) > TOKENS_AT_ONCE // 2:
                        yield _send(_part(held[0], parts), word=held[0], times=held[1])
                        held = [x[:0] for x in held]
        held = _totals(held[:1], held[1])
        yield _send(_part(held[0], parts), word=held[0], times=held[1])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, (word, times) = _receive(batches, **kinds)
        if part >= 0:
            word, times = _totals([word], times)
            order = np.argsort(-times, kind="stable")
            rank = np.empty(len(word), np.uint32)
            rank[order] = np.arange(FIRST_RANK, FIRST_RANK + len(word))
            mapped.save(folder, part, word=word, rank=rank, sizes=np.array([times.sum(), len(word)]),
                        count=np.append([0] * FIRST_RANK, times[order]).astype(np.min_scalar_type(times.max())))
        yield pa.RecordBatch.from_arrays([pa.array([len(word)])], ["n"])

    sent = texts.select(text).mapInArrow(count, _sent(**kinds))
    packed.exchange(sent, parts).mapInArrow(merge, "n long").agg(F.sum("n")).collect()


def train(texts: DataFrame, text: str = "text") -> str:
    """Count the model over every text (null: empty) and return the folder that holds it."""
    folder, parts = mapped.shared_folder(texts, "language-model"), packed.partitions_for(texts)
    _count_words(texts, text, folder, parts)
    triple = dict.fromkeys(["before", "earlier", "word", "times"], np.uint32)
    pair = dict.fromkeys(["word", "before", "kinds"], np.uint32)
    owned = {"owner": np.uint32} | dict.fromkeys(["total", "ones", "twos", "more"], np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, waiting = Vocabulary(folder, parts), []

        def flush() -> pa.RecordBatch:
            before, earlier, word = (np.concatenate(x) for x in zip(*waiting))
            waiting.clear()
            both, word, times = _totals([_both(before, earlier), word], np.ones(len(word), np.uint8))
            before, earlier = (both >> _HALF).astype(np.uint32), both.astype(np.uint32)
            return _send(_part(_name(earlier, before), parts), before=before, earlier=earlier, word=word,
                         times=times.astype(np.uint32))

        for batch in batches:
            for block in text_blocks(batch.column(text)):
                hashes, offsets = _with_ends(words(block, fold=True))
                word = vocabulary.numbers(hashes)
                before = _before(word, offsets)
                waiting.append((before, _before(before, offsets), word))
                if sum(len(x[0]) for x in waiting) > TOKENS_AT_ONCE:
                    yield flush()
        if waiting:
            yield flush()

    def merge_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, (before, earlier, word, times) = _receive(batches, **triple)
        if part < 0:
            return
        both, word, times = _totals([_both(earlier, before), word], times)
        owner, total, ones, twos, more = _followed(both, times)
        owner, context = mix(owner), mix(both)
        lone, once = np.repeat(total == 1, ones + twos + more), total == 1
        name, follower = _follower(owner), _follower(word)
        mapped.save(folder, part, spectrum=np.array(_spectrum(times)),
                    **_by_count("triple", context[~lone], follower[~lone], times[~lone]),
                    **_table("context_once", owner[once], name[once], follower=(follower[lone] >> _HALF).astype(np.uint32)),
                    **_table("context", owner[~once], name[~once], *(x[~once] for x in (total, ones, twos, more))))
        pairs, kinds = np.unique(_both(word, both.astype(np.uint32)), return_counts=True)
        word = (pairs >> _HALF).astype(np.uint32)
        yield _send(word % np.uint32(parts), word=word, before=pairs.astype(np.uint32), kinds=kinds.astype(np.uint32))

    def merge_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, (word, before, earlier) = _receive(batches, **pair)
        if part < 0:
            return
        pairs, earlier = _totals([_both(word, before)], earlier)
        word, before = (pairs >> _HALF).astype(np.uint32), pairs.astype(np.uint32)
        kinds, name = np.bincount(word // np.uint32(parts)), _name(before, word)
        mapped.save(folder, part, kinds=kinds.astype(np.min_scalar_type(kinds.max())),
                    totals=np.array([len(word), *_spectrum(earlier), *_spectrum(kinds), (kinds > 2).sum()]),
                    **_by_count("pair", name, _follower(name), earlier))
        owner, *followed = _followed(before, earlier)
        yield _send(owner % np.uint32(parts), owner=owner, **dict(zip([*owned][1:], followed)))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, (owner, *followed) = _receive(batches, **owned)
        if part >= 0:
            owner, *followed = _totals([owner], *followed)
            dense = np.zeros((len(followed), int(owner[-1]) // parts + 1), np.int64)
            dense[:, owner // np.uint32(parts)] = followed
            rows, codes = _coded(*dense)
            mapped.save(folder, part, owner_rows=rows, owner_codes=codes)
        yield pa.RecordBatch.from_arrays([pa.array([len(owner)])], ["n"])

    triples = texts.select(text).mapInArrow(count, _sent(**triple))
    pairs = packed.exchange(triples, parts).mapInArrow(merge_triples, _sent(**pair))
    owners = packed.exchange(pairs, parts).mapInArrow(merge_pairs, _sent(**owned))
    packed.exchange(owners, parts).mapInArrow(follow, "n long").agg(F.sum("n")).collect()
    return folder


def _only(groups: list[np.ndarray], wanted: np.ndarray) -> list[np.ndarray]:
    return [group[wanted[group]] for group in groups]


class Model(Vocabulary):
    """A trained model's arrays, mapped into memory."""

    def __init__(self, folder: str, parts: int) -> None:
        super().__init__(folder, parts)
        totals = sum((np.array(x) for x in self.arrays.get("totals", {}).values()), np.zeros(10, np.int64))
        self.pairs = int(totals[0])
        spectrum = sum((np.array(x) for x in self.arrays.get("spectrum", {}).values()), np.zeros(4, np.int64))
        self.triple_discounts = _discounts(spectrum)
        self.pair_discounts, self.word_discounts = _discounts(totals[1:5]), _discounts(totals[5:9])
        seen = np.array([totals[5], totals[6], totals[9]])
        self.unseen = float(self.word_discounts[1:] @ seen) / self.pairs if self.pairs else 1.0

    def by_part(self, part: np.ndarray) -> list[np.ndarray]:
        """The places of each partition's entries."""
        order = np.argsort(part.astype(np.min_scalar_type(self.parts)), kind="stable")
        return np.split(order, np.searchsorted(part[order], np.arange(1, self.parts)))

    def of_word(self, groups: list[np.ndarray], word: np.ndarray, name: str) -> np.ndarray:
        """What an array in the order of the words' ranks holds for each word, 0 beyond its end."""
        out = np.zeros(len(word), np.int64)
        for part, stored in self.arrays.get(name, {}).items():
            rank = word[groups[part]] // np.uint32(self.parts)
            known = rank < len(stored)
            out[groups[part][known]] = stored[rank[known]]
        return out

    def followed(self, groups: list[np.ndarray], word: np.ndarray) -> np.ndarray:
        """What follows each word: a total, and how many were counted once, twice and more often."""
        out = np.zeros((4, len(word)), np.int64)
        for part, stored in self.arrays.get("owner_codes", {}).items():
            rank = word[groups[part]] // np.uint32(self.parts)
            known = rank < len(stored)
            out[:, groups[part][known]] = self.arrays["owner_rows"][part][stored[rank[known]]].T
        return out

    def find(self, groups: list[np.ndarray], name: str, keys: np.ndarray, checks: np.ndarray
             ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each partition, which keys its table has and where."""
        for part, index in self.arrays.get(f"{name}_index", {}).items():
            asked, prints = groups[part], self.arrays[f"{name}_print"][part]
            if len(asked) and len(prints):
                at = perfect_hash.places(index, keys[asked], checks[asked])
                asked, at = asked[at >= 0], at[at >= 0]
                same = prints[at] == _print(keys[asked], checks[asked])
                yield part, asked[same], at[same]

    def numbers_of(self, groups: list[np.ndarray], name: str, keys: np.ndarray, checks: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` numbers stored for each key that was counted more than once, else 0."""
        out = np.zeros((n, len(keys)), np.int64)
        for part, asked, at in self.find(groups, name, keys, checks):
            out[:, asked] = self.arrays[f"{name}_rows"][part][self.arrays[f"{name}_codes"][part][at]].T
        return out

    def times(self, groups: list[np.ndarray], name: str, keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
        """How often each key was counted."""
        out = self.numbers_of(groups, name, keys, checks, 1)[0]
        for _, asked, _ in self.find(_only(groups, out == 0), f"{name}_once", keys, checks):
            out[asked] = 1
        return out

    def interpolate(self, times: np.ndarray, followed: list[np.ndarray], discounts: np.ndarray,
                    lower: np.ndarray) -> np.ndarray:
        """Discounted shares of what follows a context, with the rest given to the lower order."""
        total, *kinds = followed
        spent = sum(discount * n for discount, n in zip(discounts[1:], kinds))
        base = np.maximum(total, 1)
        return (times - discounts[np.minimum(times, 3)]) / base + np.where(total > 0, spent / base, 1.0) * lower

    def score(self, found: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each text: tokens, known tokens, log10 under add-one word counts and log10 under the model."""
        hashes, offsets = _with_ends(found)
        word = self.numbers(hashes)
        before = _before(word, offsets)
        by_word, by_before = self.by_part(word % np.uint32(self.parts)), self.by_part(before % np.uint32(self.parts))
        count, kinds = (self.of_word(by_word, word, name) for name in ("count", "kinds"))
        chance = (kinds - self.word_discounts[np.minimum(kinds, 3)]) / max(self.pairs, 1) + self.unseen / (self.words + 1)
        name = _name(before, word)
        chance = self.interpolate(self.times(by_word, "pair", name, _follower(name)), [*self.followed(by_before, before)],
                                  self.pair_discounts, chance)
        context, follower = _name(_before(before, offsets), before), _follower(word)
        groups, name = self.by_part(_part(context, self.parts)), _follower(context)
        after = self.numbers_of(groups, "context", context, name, 4)
        often = after[0] > 0
        times = self.times(_only(groups, often), "triple", context, follower)
        for part, asked, at in self.find(_only(groups, ~often), "context_once", context, name):
            after[:2, asked] = 1
            times[asked] = self.arrays["context_once_follower"][part][at] == follower[asked] >> _HALF
        chance = self.interpolate(times, [*after], self.triple_discounts, chance)
        plain = np.log10((count + 1) / (self.tokens + self.words + 1))
        return np.diff(offsets), per_text((count > 0).astype(np.int64), offsets), per_text(plain, offsets), \
            per_text(np.log10(chance), offsets)


def score_texts(docs: DataFrame, folder: str, text: str = "text") -> DataFrame:
    """Every row without its text, with what the model in ``folder`` says about it.

    Adds ``n_tokens`` (words and the end token), ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (log10 of the text's probability under add-one word counts), ``score`` (the same under the model) and
    ``perplexity`` per token. A null text counts as empty: one end token.
    """
    kinds = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double",
             "perplexity": "double"}
    others, parts = [c for c in docs.columns if c != text and c not in kinds], packed.partitions_for(docs)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(folder, parts)
        for batch in batches:
            for block in text_blocks(batch.column(text), SCORED_BYTES):
                n, known, base, score = model.score(words(block, fold=True))
                rest = batch.slice(block.first_row, len(block)).select(others)
                added = [n, known, np.full(len(n), model.tokens), base, score, 10 ** np.minimum(-score / n, 300)]
                yield pa.RecordBatch.from_arrays([*rest.columns, *map(pa.array, added)], [*others, *kinds])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema]
    return docs.select(*others, text).mapInArrow(judge, ", ".join([*fields, *(f"{k} {v}" for k, v in kinds.items())]))


def held_out_scores(docs: DataFrame, held_out: Column, text: str = "text") -> DataFrame:
    """Train on the rows that are not held out and score every row; a null ``held_out`` trains."""
    marked = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    return score_texts(marked, train(marked.where("not held_out"), text), text)
