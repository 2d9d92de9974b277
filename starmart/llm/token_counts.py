"""Exact token counts of every prefix of a text, by dynamic programming.

In a byte-pair encoding the tokens of a prefix are the tokens of a shorter
prefix plus one last token, and that token is the only one that its left
neighbour tolerates (encoding the two together gives the two again).  So one
pass over a word, from left to right, yields the token count at every position
without encoding any prefix.  From the stored counts follow the tokens of a
text cut anywhere and the longest cut within a token budget.

For byte-level vocabularies whose words are split by the usual pattern
(contractions, letters, digits, other signs, white space).
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.shared import few_rows
from starmart.llm.tokens import words

#: Words, pieces and token pairs that a worker keeps; beyond it the memory starts afresh.
REMEMBERED = 1_500_000
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WHITE_RUN = regex.compile(r"\s{2,}")
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def byte_letters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class PrefixCounter:
    """Counts tokens at every code point of a text under the vocabulary in ``path``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        self.letters = byte_letters()
        self.tokens = ["", *dict.fromkeys([*self.letters, *(a + b for a, b in merges)])]
        #: Finds all tokens in a text: by their ends, and of those with one end the longest first.
        self.finder = ahocorasick.Automaton()
        for number, token in enumerate(self.tokens[1:], 1):
            self.finder.add_word(token, (number, len(token)))
        self.finder.make_automaton()
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.any_special = regex.compile("|".join(special) or r"(?!)")
        self.unusual = regex.compile("|".join([r"\s{2,}", *_LONG_CONTRACTIONS, *special]))
        self.neighbours: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The parts a token passes through at one end (0: left, 1: right), each with the merge that ends it."""
        found, until = [(token, math.inf)], self.parts.get(token)
        while until:
            token = until[side]
            found.append((token, self.rank[until]))
            until = self.parts.get(token)
        return found

    def _side_by_side(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' text gives the two again; ``left`` may be nothing (0).

        It does not if parts that meet at the border merge before either token takes them in.
        """
        ends, starts = self._edge(self.tokens[left], 1), self._edge(self.tokens[right], 0)
        for a, a_until in ends:
            for b, b_until in starts:
                rank = self.rank.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def _piece_steps(self, piece: str) -> bytes:
        """Changes of the count from code point to code point of one piece, read as if nothing else followed."""
        # A piece that starts with a space is a whole word, known without that space.
        memory, name = (self.known, piece[1:]) if piece[0] == " " else (self.pieces, piece)
        if name in memory:
            return memory[name]
        plain = piece.isascii() and piece.isprintable()
        encoded = [] if plain else [c.encode("utf-8", "replace") for c in piece]
        spelt = piece.replace(" ", self.letters[32]) if plain else "".join(
            self.letters[b] for b in b"".join(encoded))
        neighbours, width = self.neighbours, len(self.tokens)
        last, counts, reached = [0], [0], -1
        for end, (token, size) in self.finder.iter(spelt):
            if end > reached:
                start = end + 1 - size
                pair = last[start] * width + token
                fits = neighbours.get(pair)
                if fits is None:
                    fits = neighbours[pair] = self._side_by_side(last[start], token)
                if fits:
                    last.append(token)
                    counts.append(counts[start] + 1)
                    reached = end
        if not plain:
            counts = [0, *(counts[end] for end in accumulate(map(len, encoded)))]
        found = bytes([(b - a) & 255 for a, b in zip(counts, counts[1:])])
        if len(piece) <= 32:
            memory[name] = found
        return found

    def _counts(self, text: str) -> list[int]:
        """Counts after each code point of text without special tokens."""
        found, total = [], 0
        for match in _PIECE.finditer(text):
            found += (total + count_at(self._piece_steps(match[0]))[1:]).tolist()
            total = found[-1]
            if match[0] in _LONG_CONTRACTIONS:
                found[-2] = total + 1  # a prefix ending in the middle has a sign and a letter
        for run in _WHITE_RUN.finditer(text):
            # The run's last character belongs to the word behind it; a prefix
            # that ends inside the run has all of its white space in one piece.
            before = found[run.start() - 1] if run.start() else 0
            found[run.start():run.end()] = (before + count_at(self._piece_steps(run[0]))[1:]).tolist()
        return found

    def steps(self, word: str) -> bytes:
        """Changes of the count from code point to code point of one word, one signed byte each."""
        if not self.unusual.search(word):
            return b"".join(map(self._piece_steps, _PIECE.findall(word)))
        found: list[int] = []
        for match in self.any_special.finditer(word):
            start, before = len(found), found[-1] if found else 0
            found += [before + c for c in self._counts(word[start:match.end()])]
            found[-1] = (found[match.start() - 1] if match.start() else 0) + 1
        start, before = len(found), found[-1] if found else 0
        found += [before + c for c in self._counts(word[start:])]
        return bytes((b - a) & 255 for a, b in zip([0, *found], found))

    def prefix_steps(self, text: str) -> bytes:
        """``steps`` of a whole text, working out each distinct word once."""
        first, *rest = words(text)
        if len(self.known) + len(self.pieces) + len(self.neighbours) > REMEMBERED:
            self.known, self.pieces, self.neighbours = {}, {}, {}
        known = self.known
        for word in set(rest).difference(known):
            known[word] = self.steps(" " + word)
        return self.steps(first) + b"".join(map(known.__getitem__, rest))


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """This worker's counter for the vocabulary file at ``path``."""
    return PrefixCounter(path)


def count_at(steps: bytes) -> np.ndarray:
    """Token count of every prefix: item ``i`` counts the first ``i`` code points."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)])


def longest_within(steps: bytes, budget: int) -> int:
    """Code points of the longest prefix of at most ``budget`` tokens."""
    return int(np.flatnonzero(count_at(steps) <= budget)[-1])


def prefix_tokens(docs: DataFrame, tokenizer: str, budget: int, id_col: str = "doc_id",
                  text_col: str = "text", with_steps: bool = True) -> DataFrame:
    """Token counts per document under the vocabulary file ``tokenizer``.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens``,
    ``over_limit`` (more than ``budget`` tokens), ``fits_chars`` (code points of
    the longest prefix within ``budget``) and, unless ``with_steps`` is off,
    ``steps``: the count's change at every code point, from which
    ``count_at`` answers any later truncation question without encoding.
    NULL and empty texts have no tokens; strings of special tokens inside a
    text count as those tokens.  Rows repeating an id are counted each.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = counter(tokenizer)
        for batch in few_rows(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                steps = table.prefix_steps(text)
                total = int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))
                fits = len(steps) if total <= budget else longest_within(steps, budget)
                rows.append((total, fits, steps if with_steps else None))
            found = [pa.array([r[i] for r in rows], kind)
                     for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), *found],
                names=["id", "n_bytes", "n_tokens", "fits_chars", "steps"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, fits_chars long, steps binary")
    found = counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                           (F.col("n_tokens") > budget).alias("over_limit"), "fits_chars", "steps")
    return found if with_steps else found.drop("steps")
