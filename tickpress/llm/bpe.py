"""Byte-pair encoding as a streaming transducer, and its incremental decoder.

The tokenizer file (``tokenizers`` JSON with byte-level BPE and an end-of-word
suffix) is read, never trained. A word can be of any length: the encoder keeps a
short window of it, and emits a token as soon as no later text can change it.
How far a later character can reach back follows from the merge list alone
(``lookahead``), so memory stays constant for any text.
"""

from __future__ import annotations

import codecs
import functools
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpress.llm.frames import map_slices, own_columns

# White space by str.split() that the tokenizer's patterns treat as symbols.
SEPARATOR_CONTROLS = "\x1c\x1d\x1e\x1f"
# Letters and digits to the regex module, but symbols to the tokenizers library, whose Unicode tables are older.
LATER_LETTERS = (
    "\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
# Capitals that Unicode 16 and 17 added, and their small letters, which Python 3.13 does not know yet.
NEWER_CAPITALS = str.maketrans(
    "\u1c89\ua7cb\ua7cc\ua7ce\ua7d2\ua7d4\ua7da\ua7dc" + "".join(map(chr, [*range(0x10D50, 0x10D66), *range(0x16EA0, 0x16EB9)])),
    "\u1c8a\u0264\ua7cd\ua7cf\ua7d3\ua7d5\ua7db\u019b" + "".join(map(chr, [*range(0x10D70, 0x10D86), *range(0x16EBB, 0x16ED4)])))
# Texts between white space up to this length are remembered with their ids ...
CACHED_CHARS = 32
# ... for at most twice so many different ones in a worker.
CACHED_CHUNKS = 200_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others, in order, take the
    code points from 256 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def lookahead(merges: list[tuple[str, str]], suffix: str) -> int:
    """How many symbols from a token's start decide whether the token is final.

    A merge of ``left`` and ``right`` happens if both stand side by side when its
    turn comes. What follows can only prevent that by consuming one of them in an
    earlier merge, whose right half again depends on what follows it. One pass in
    merge order therefore gives, for each token, the reach of its formation
    (``formed``) and of the merges that could consume it from the right (``taken``).
    """
    def length(token: str) -> int:
        return len(token.removesuffix(suffix)) if suffix else len(token)

    formed: dict[str, int] = defaultdict(lambda: 1)
    taken: dict[str, int] = defaultdict(int)
    for left, right in merges:
        beyond = max(formed[right], length(right) + taken[right], taken[left])
        formed[left + right] = max(formed[left + right], formed[left], length(left) + beyond)
        taken[left] = beyond
    return max((max(reach, length(t) + taken[t]) for t, reach in list(formed.items())), default=1)


class Tokenizer:
    """Encodes and decodes as the given tokenizer file says, special tokens not added."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, vocab = spec["model"], spec["model"]["vocab"]
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        suffix = model["end_of_word_suffix"] or ""
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        pattern = split["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        for kind in (r"\p{L}", r"\p{N}"):
            pattern = pattern.replace(kind, f"[{kind}--[{LATER_LETTERS}]]")
        self.words_beside_later = regex.compile(pattern, regex.V1)
        self.later = regex.compile(f"[{LATER_LETTERS}]")
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocab[a + b] for a, b in merges]
        self.lengths = {i: len(t.removesuffix(suffix)) for t, i in vocab.items()}
        symbols = byte_symbols()
        self.inner = [vocab[symbols[b]] for b in range(256)]
        self.final = [vocab[symbols[b] + suffix] for b in range(256)]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.reach = lookahead(merges, suffix)
        self.pieces = {i: t for t, i in vocab.items()} | {i: t for t, i in self.specials.items()}
        self.spaced = {i: " " + t for i, t in self.pieces.items()}
        self.suffix, self.joined = suffix, spec["decoder"] is None
        self.bytes = {s: b for b, s in symbols.items()}
        self.seen: dict[str, tuple[int, ...]] = {}
        self.older = self.seen

    def _merge(self, ids: list[int]) -> list[int]:
        """Applies the merges in order of rank, the leftmost first, to one window of symbols."""
        rank, merged, none = self.ranks.get, self.merged, len(self.merged)
        ranks = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            ids[at] = merged[best]
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank((ids[at - 1], ids[at]), none)
            if at < len(ranks):
                ranks[at] = rank((ids[at], ids[at + 1]), none)
        return ids

    def _symbols(self, part: bytes, last: bool) -> list[int]:
        ids = [self.inner[b] for b in part]
        if last:
            ids[-1] = self.final[part[-1]]
        return ids

    def encode_word(self, word: bytes) -> Iterator[int]:
        """Tokens of one word, each as soon as it is final; holds a window of the word only."""
        start, window = 0, 4 * self.reach
        while start < len(word):
            part = word[start:start + window]
            last, end = start + len(part) == len(word), 0
            for token in self._merge(self._symbols(part, last)):
                if not last and end + self.reach > len(part) - 1:
                    break
                yield token
                end += self.lengths[token]
            start += end

    def _remembered(self, text: str) -> tuple[int, ...] | None:
        """Ids of a word or chunk met before. Two generations: what is used again stays."""
        ids = self.older.get(text)
        if ids is not None:
            self._remember(text, ids)
        return ids

    def _remember(self, text: str, ids: tuple[int, ...]) -> tuple[int, ...]:
        if len(self.seen) >= CACHED_CHUNKS:
            self.seen, self.older = {}, self.seen
        self.seen[text] = ids
        return ids

    def _word(self, word: str) -> Iterable[int]:
        if len(word) > CACHED_CHARS:
            return self.encode_word(word.encode())
        ids = self.seen.get(word) or self._remembered(word)
        return ids or self._remember(word, tuple(self._merge(self._symbols(word.encode(), True))))

    def _chunk(self, chunk: str) -> Iterable[int]:
        """Ids of the text between two white spaces."""
        if chunk.isalpha():  # one word
            return self._word(chunk)
        words = self.words
        if not chunk.isascii():
            chunk = chunk.translate(NEWER_CAPITALS)
            words = self.words_beside_later if self.later.search(chunk) else words
        if len(chunk) > CACHED_CHARS:
            return chain.from_iterable(self._word(match[0]) for match in words.finditer(chunk))
        return self._remembered(chunk) or self._remember(
            chunk, tuple(chain.from_iterable(map(self._word, words.findall(chunk)))))

    def _encode_plain(self, text: str) -> Iterator[Iterable[int]]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # sigma has one lower case here
        text = text.lower()
        controls = any(c in text for c in SEPARATOR_CONTROLS)
        for chunk in regex.split(r"\s+", text) if controls else text.split():
            yield self.seen.get(chunk) or self._chunk(chunk)

    def encode(self, text: str) -> Iterator[int]:
        """Ids of the whole text. A special token's own string in the text gives its id."""
        parts = self.special.split(text) if self.special else [text]
        return chain.from_iterable(chain.from_iterable(
            ((self.specials[part],),) if i % 2 else self._encode_plain(part) for i, part in enumerate(parts)))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Pieces of text, one for each id, as the tokenizer file's decoder gives them.

        A file without a decoder shows its vocabulary entries with a space between them.
        """
        if not self.joined:
            return self.read(ids)
        pieces = map(self.spaced.__getitem__, ids)
        return chain((piece[1:] for piece in islice(pieces, 1)), pieces)

    def read(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text, one piece for each id: byte symbols become UTF-8, word ends a space.

        The state between ids is the unfinished character, at most three bytes;
        bytes that form no character become U+FFFD.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        special = set(self.specials.values())
        for i in ids:
            if i in special:
                yield state.decode(b"", True) + self.pieces[i]
                state.reset()
                continue
            piece = self.pieces[i]
            ends = bool(self.suffix) and piece.endswith(self.suffix)
            body = piece.removesuffix(self.suffix) if ends else piece
            yield state.decode(bytes(self.bytes[c] for c in body), ends) + " " * ends
        yield state.decode(b"", True)


@functools.lru_cache(maxsize=2)
def load(path: str) -> Tokenizer:
    return Tokenizer(path)


def encode_texts(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``ids`` of the whole text and ``decoded``, what they decode to.

    ``path`` names the tokenizer file on every executor. A null or empty text has no
    ids and decodes to an empty text. Repeated documents each get their row.
    """
    def encode(rows: pd.DataFrame) -> pd.DataFrame:
        tokenizer = load(path)
        ids = [np.fromiter(tokenizer.encode(t or ""), np.int32) for t in rows["text"]]
        return pd.DataFrame({"doc_id": rows["doc_id"], "ids": pd.Series(ids, rows.index, object),
                             "decoded": ["".join(tokenizer.decode(i.tolist())) for i in ids]})

    return map_slices(own_columns(docs, doc_id=doc_id, text=text).withColumn("doc_id", F.col("doc_id").cast("long")),
                      encode, doc_id=pa.int64(), ids=pa.list_(pa.int32()), decoded=pa.string())
