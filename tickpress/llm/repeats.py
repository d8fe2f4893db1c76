"""Removal of long passages that occur more than once in a corpus.

A byte goes if it lies in a string of ``length`` bytes that starts anywhere else too.
Rolling-hash triggers cut the texts into phrases by their content alone, so repeated
text is cut alike wherever it stands. A phrase holds all windows of ``length`` bytes
that share one trigger, and equal windows always have equal triggers. Counting whole
phrases therefore settles the inside of every repeated passage.

The phrases of a trigger that differ, at the ends of passages, are brought together and put
into corpus order by prefix-free parsing. One suffix array orders what leads up to the
triggers, over the dictionary of distinct beginnings; a second order ranks how the text goes
on from there. Together they order all windows without sorting them byte by byte, and
a window is repeated if it shares ``length`` bytes with a neighbour. Where a trigger has too
many different phrases for one task, their windows are counted by Spark instead.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.llm.frames import broadcast_up_to, map_slices, own_columns
from tickpress.session import cut_lineage

# Bytes of a text that are hashed at a time; blocks overlap by a window.
BLOCK = 1 << 20
# Different phrases that one task compares in memory, and that one trigger may add to them.
GROUP_PHRASES = 4_000
# Phrases to cut out of documents, or spans to remove, that are broadcast at most.
BROADCAST_ROWS = 1_000_000
# A key with more than this part of all rows is hot; there are fewer such keys than this.
HOT_PART = 1_000

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

_rng = np.random.default_rng(17)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_VALUES = _rng.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_AT = np.uint64((1 << 24) - 1)  # a key's low bits hold the position in the block


class Block:
    """Polynomial hashes of any substrings of some bytes."""

    _powers = np.cumprod(np.r_[np.uint64(1), np.full(BLOCK + 4096, _BASE)])
    _inverse = np.cumprod(np.r_[np.uint64(1), np.full(BLOCK + 4096, np.uint64(pow(int(_BASE), -1, 1 << 64)))])

    def __init__(self, data: np.ndarray):
        self.sums = np.r_[np.uint64(0), np.cumsum(_VALUES[data] * self._powers[:len(data)])]

    def hashes(self, starts, ends) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * self._inverse[starts]
        return (value ^ (value >> np.uint64(32))) * _BASE


def _sliding_minimum(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, from running minima of fixed blocks in both directions."""
    count = len(keys) - width + 1
    rows = np.pad(keys, (0, -len(keys) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def cut_phrases(data: bytes, length: int) -> np.ndarray:
    """Phrases of one text, a row each: hashes of its trigger and of itself, first and last window, bytes before the trigger.

    The trigger of a window is its half-length substring with the least hash, the
    leftmost of equal ones. Neighbouring windows with one trigger form a phrase.
    """
    half, found = length // 2, [np.empty((0, 5), np.int64)]
    codes = np.frombuffer(data, np.uint8)
    for start in range(0, len(codes) - length + 1, BLOCK):
        part = codes[start:start + BLOCK + length - 1]
        block, places = Block(part), np.arange(len(part) - half + 1)
        keys = block.hashes(places, places + half)
        triggers = _sliding_minimum((keys & ~_AT) | places.astype(np.uint64), length - half + 1) & _AT
        first = np.flatnonzero(np.r_[True, triggers[1:] != triggers[:-1]])
        last = np.r_[first[1:], len(triggers)] - 1
        at = triggers[first].astype(np.int64)
        found.append(np.column_stack([
            keys[at].view(np.int64), block.hashes(first, last + length).view(np.int64), first + start, last + start, at - first]))
    return np.concatenate(found)


def window_hashes(data: bytes, length: int) -> np.ndarray:
    """Hashes of all windows of a phrase."""
    starts = np.arange(len(data) - length + 1)
    return Block(np.frombuffer(data, np.uint8)).hashes(starts, starts + length).view(np.int64)


def _phrases(texts: DataFrame, length: int) -> DataFrame:
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        found = [cut_phrases((t or "").encode("utf-8", "replace"), length) for t in rows["text"]]
        made = pd.DataFrame(np.concatenate(found), columns=["trigger", "phrase", "first", "last", "lead"])
        return made.assign(row=np.repeat(rows["row"].to_numpy(), [len(f) for f in found]))

    return map_slices(texts, cut, row=pa.int64(), trigger=pa.int64(), phrase=pa.int64(), first=pa.int32(), last=pa.int32(),
                      lead=pa.int32())


def _with_keys(rows: DataFrame, keys: DataFrame, *by: str) -> DataFrame:
    """Rows whose key is among ``keys``, which say in ``n`` how many rows have it.

    Rows of hot keys stay where they are: such keys are few, so they are sent to the rows.
    """
    limit = rows.count() // HOT_PART
    hot = F.broadcast(keys.where(F.col("n") > limit).select(*by))
    others = rows.join(hot, list(by), "left_anti").join(keys.where(F.col("n") <= limit), list(by), "left_semi")
    return rows.join(hot, list(by), "left_semi").unionByName(others)


def _pieces(texts: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    """The given phrases with their ``text``, cut out of the documents again."""
    listed = cut_lineage(phrases.groupBy("row").agg(
        F.collect_list(F.struct("trigger", "first", "last", "lead", "n", "large")).alias("phrases")))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for row, text, phrases in zip(rows["row"], rows["text"], rows["phrases"]):
            data = text.encode("utf-8", "replace")
            found += [(p["trigger"], row, p["first"], p["lead"], p["n"], p["large"], data[p["first"]:p["last"] + length])
                      for p in phrases]
        return pd.DataFrame(found, columns=["trigger", "row", "first", "lead", "n", "large", "text"])

    return map_slices(texts.join(broadcast_up_to(listed, BROADCAST_ROWS, "phrases"), "row"), cut, trigger=pa.int64(), row=pa.int64(),
                      first=pa.int32(), lead=pa.int32(), n=pa.int64(), large=pa.bool_(), text=pa.binary())


def suffix_ranks(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places of all suffixes in sorted order, by prefix doubling; equal suffixes share one.

    ``symbols`` holds phrases in a row, and ``ends`` the place of the last symbol of each symbol's phrase.
    """
    places, reach = np.arange(len(symbols)), 1
    ranks = np.unique(symbols, return_inverse=True)[1] + 1
    while reach <= (ends - places).max():
        ahead = places + reach
        then = np.where(ahead <= ends, ranks[np.minimum(ahead, len(ranks) - 1)], 0)
        ranks = np.unique(ranks * (len(ranks) + 1) + then, return_inverse=True)[1] + 1
        reach *= 2
    return ranks


class SortedTexts:
    """Distinct texts in order, which tell how many bytes any two of them share at the start."""

    def __init__(self, texts: list[bytes]):
        distinct = sorted(set(texts))
        number = {text: i for i, text in enumerate(distinct)}
        self.ranks = np.array([number[text] for text in texts])
        self.sizes = np.array([len(text) for text in distinct])
        width = self.sizes.max() + 1
        table = np.frombuffer(b"".join(text.ljust(width, b"\0") for text in distinct), np.uint8).reshape(-1, width)
        differ = table[1:] != table[:-1]
        differ[:, -1] = True
        # Least number of shared bytes over 1, 2, 4 ... neighbouring pairs from each text on.
        self.least = [np.minimum(differ.argmax(axis=1), np.minimum(self.sizes[1:], self.sizes[:-1]))]
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            step = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-step], self.least[-1][step:]))

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes that the texts of ranks ``a`` and ``b`` share; no ``a`` is above its ``b``."""
        found = self.sizes[a].copy()
        levels = np.frexp(b - a)[1] - 1
        for level, least in enumerate(self.least):
            of = np.flatnonzero(levels == level)
            found[of] = np.minimum(least[a[of]], least[b[of] - (1 << level)])
        return found


def repeated_in_order(trigger: np.ndarray, lead: np.ndarray, texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrase and offset of each window that occurs again in these distinct phrases, by phrase and offset.

    A window starts before or at its trigger, ``lead`` bytes into the phrase. Its place in corpus
    order is that of the bytes up to the trigger, then that of the text from the trigger on.
    """
    dictionary: dict[tuple[int, bytes], int] = {}
    marks = np.unique(trigger, return_inverse=True)[1] + 256  # a trigger closes the phrase as one symbol
    entry = np.array([dictionary.setdefault((mark, text[:size]), len(dictionary)) for mark, text, size in zip(marks, texts, lead)])
    sizes = np.array([len(start) + 1 for _, start in dictionary])
    closing = np.cumsum(sizes) - 1
    symbols = np.frombuffer(b"".join(start + b"\0" for _, start in dictionary), np.uint8).astype(np.int64)
    symbols[closing] = [mark for mark, _ in dictionary]
    beginnings = suffix_ranks(symbols, np.repeat(closing, sizes))
    following = SortedTexts([text[size:] for text, size in zip(texts, lead)])

    counts = np.array([len(text) - length + 1 for text in texts])
    own = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins, goes_on = beginnings[(closing - sizes + 1)[entry[own]] + at], following.ranks[own]
    order = np.lexsort((goes_on, begins))
    before, after = order[:-1], order[1:]
    near = np.flatnonzero(begins[before] == begins[after])
    before, after = before[near], after[near]
    equal = following.shared(goes_on[before], goes_on[after]) + lead[own[after]] - at[after] >= length
    again = np.zeros(len(own), bool)
    again[before[equal]] = again[after[equal]] = True
    return own[again], at[again]


def _compare(length: int):
    """Runs of repeated windows in the phrases that occur once; the others are repeated as a whole."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own, at = repeated_in_order(rows["trigger"].to_numpy(), rows["lead"].to_numpy(), list(rows["text"]), length)
        once = rows["n"].to_numpy()[own] == 1
        own, at = own[once], at[once]
        begins = np.r_[True, (own[1:] != own[:-1]) | (at[1:] != at[:-1] + 1)] if len(own) else np.empty(0, bool)
        ends = np.r_[begins[1:], True] if len(own) else begins
        first = rows["first"].to_numpy()[own[begins]]
        return pd.DataFrame({"row": rows["row"].to_numpy()[own[begins]], "first": first + at[begins], "last": first + at[ends]})

    return compare


def _count_windows(pieces: DataFrame, length: int) -> DataFrame:
    """The same runs, one for each window, for triggers with any number of phrases."""
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        windows = [window_hashes(t, length) for t in rows["text"]]
        each = rows.drop(columns="text").loc[rows.index.repeat([len(w) for w in windows])]
        return each.assign(window=np.concatenate(windows), first=each["first"] + np.concatenate([np.arange(len(w)) for w in windows]))

    windows = cut_lineage(map_slices(pieces.select("trigger", "row", "first", "n", "text"), cut, trigger=pa.int64(),
                                     window=pa.int64(), row=pa.int64(), first=pa.int32(), n=pa.int64()))
    again = windows.groupBy("trigger", "window").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("n"))
    return _with_keys(windows, cut_lineage(again.where("copies > 1")), "trigger", "window").select("row", "first", F.col("first").alias("last"))


def repeated_windows(texts: DataFrame, length: int, group_phrases: int = GROUP_PHRASES) -> DataFrame:
    """``row``, ``first`` and ``last``: runs of windows that occur more than once. ``texts`` has ``row`` and ``text``."""
    phrases = cut_lineage(_phrases(texts, length))
    triggers = cut_lineage(phrases.groupBy("trigger").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    known = cut_lineage(_with_keys(phrases, triggers, "trigger"))  # most text ends here: it occurs once
    counted = cut_lineage(known.groupBy("trigger", "phrase").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first", "last", "lead")).alias("one")))
    whole = _with_keys(known, counted.where("n > 1"), "trigger", "phrase").select("row", "first", "last")
    # One copy of each different phrase stands for all.
    mixed = counted.groupBy("trigger").agg((F.count(F.lit(1)) > group_phrases).alias("large"), F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    pieces = cut_lineage(_pieces(texts, counted.join(mixed, "trigger").select("trigger", "n", "large", "one.*"), length))
    small = pieces.where("not large")
    groups = small.count() // group_phrases + 1
    compared = small.groupBy(F.pmod(F.xxhash64("trigger"), F.lit(groups)).alias("part")).applyInPandas(
        _compare(length), "row long, first int, last int")
    return whole.unionByName(compared).unionByName(_count_windows(pieces.where("large"), length))


def _merge(runs, length: int) -> list[tuple[int, int]]:
    """Byte spans covered by runs of windows, joined where they touch."""
    spans: list[tuple[int, int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in runs):
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], last + length))
        else:
            spans.append((first, last + length))
    return spans


def remove_repeats(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``removed`` (start, end spans) and ``kept``, the other bytes.

    Spans count UTF-8 bytes, ends exclusive. All occurrences go, the first included;
    they may overlap and lie in one document, but never cross documents. Phrases are
    counted by 128 bits of hashes. A null text counts as empty; repeated documents
    repeat each other's text.
    """
    texts = cut_lineage(own_columns(docs, doc_id=doc_id, text=text).withColumn("row", F.monotonically_increasing_id()))
    runs = repeated_windows(texts.select("row", "text"), length).groupBy("row").agg(
        F.collect_list(F.struct("first", "last")).alias("runs"))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        spans = [[{"start": a, "end": b} for a, b in _merge(runs, length)] for runs in rows["runs"]]
        return pd.DataFrame({"row": rows["row"], "removed": pd.Series(spans, rows.index, object)})

    def remove(rows: pd.DataFrame) -> pd.DataFrame:
        made = []
        for text, removed in zip(rows["text"], rows["removed"]):
            data, spans = (text or "").encode("utf-8", "replace"), [] if removed is None else list(removed)
            ends = [0, *(span["end"] for span in spans)]
            starts = [*(span["start"] for span in spans), len(data)]
            made.append((len(data), spans, b"".join(data[a:b] for a, b in zip(ends, starts))))
        return pd.DataFrame(made, columns=["n_bytes", "removed", "kept"]).assign(doc_id=rows["doc_id"].to_numpy())

    removed = cut_lineage(map_slices(runs, merge, row=pa.int64(), removed=SPANS))
    return map_slices(
        texts.join(broadcast_up_to(removed, BROADCAST_ROWS, "removed"), "row", "left"), remove, doc_id=pa.int64(),
        n_bytes=pa.int64(), removed=SPANS, kept=pa.binary())
