"""Token ids of whole texts, encoding each distinct word once.

Byte-pair encoders first split a text into pieces and never merge across
them, so a text's ids are its pieces' ids in order.  Texts are cut only where
every piece boundary is certain; tokenizers of other kinds get whole texts.

Words repeat far more often than texts do.  Arrow cuts the texts of a batch into
words, numbers the different ones and puts the ids together again.  Those in
Latin letters go through tiktoken with the merges of the tokenizer's own file,
which gives the same ids in less than half the time.  All others go through the
tokenizer, and each worker keeps the ids of those it has seen.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: New words after which a worker forgets those that it has not met since as many words before.
REMEMBERED = 250_000
#: New words handed to the tokenizer as one text, with a special token between each two.
JOINED = 16

# A space behind white space belongs to the same run of white space.
_SPACE_RUN = re.compile(r"\s ")
_WORD_START = re.compile(r"(?<=\S) ")
#: Texts with such a run, or with a space in front, in the syntax of Arrow's expressions.
_UNEVEN = r"^ |[\s\x0b\x1c-\x1f\x{85}\p{Z}] "
#: Words whose characters every Unicode version and library classes, composes and lower-cases alike.
_LATIN = r"^[\x01-\x1b\x20-\x{24f}]*$"
#: The pieces into which byte-level tokenizers split a text.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def words(text: str) -> list[str]:
    """Cut ``text`` at each space that follows a visible character, leaving that space out."""
    return _WORD_START.split(text) if _SPACE_RUN.search(text) or text[:1] == " " else text.split(" ")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + at): byte for at, byte in enumerate(hidden)}


def latin_encoder(spec: dict, lead: str) -> Callable[[pa.Array], pa.Array] | None:
    """A function giving the ids of words that ``_LATIN`` matches, or None if the file's merges do not allow it.

    tiktoken merges in order of token ids, so they must ascend with the merges.
    A token that ends a word gets a zero byte at its end, as does every piece.
    All words are encoded as one text, each with ``lead`` in front and a mark
    between each two that no word contains.
    """
    import regex
    import tiktoken

    model = spec["model"]
    if model.get("type") != "BPE" or any(model.get(name) for name in (
            "dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")):
        return None
    vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    byte_of, added, ranks = _byte_letters(), {t["content"] for t in spec["added_tokens"]}, {}
    for token, number in vocabulary.items():
        ends = bool(suffix) and token.endswith(suffix)
        body = bytes(byte_of[c] for c in token.removesuffix(suffix)) if token not in added else b""
        if body and not (suffix and b"\0" in body and (ends or len(body) > 1)):
            ranks[body + b"\0" * ends] = number
    mark, mark_id = " \0" if suffix else "\0", max(vocabulary.values()) + 1
    table = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00" if suffix else _BYTE_LEVEL, mergeable_ranks=ranks,
                              special_tokens={mark: mark_id})
    if suffix:
        pieces = regex.compile(" |" + spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        lower = str.lower if "Lowercase" in json.dumps(spec["normalizer"]) else str

    def joined(some: pa.Array) -> str:
        # Where a piece ends a word, white space only parts pieces: a line feed stands for a word's own spaces.
        some, between = some.cast(pa.string()), mark + lead
        if suffix:
            some, between = pc.replace_substring(some, " ", "\n"), " "
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some), between)[0].as_py()
        return "".join([piece + "\0" for piece in pieces.findall(lower(text))]) if suffix else lead + text

    def encode(some: pa.Array) -> pa.Array:
        ids = table.encode_to_numpy(joined(some), allowed_special="all")
        is_mark = ids == mark_id
        marks = np.flatnonzero(is_mark)
        ids = ids[~is_mark].astype("<u4")
        ends = 4 * np.concatenate([[0], marks - np.arange(len(marks)), [len(ids)]]).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(some), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    return encode


class WordEncoder:
    """Token ids (little-endian unsigned 32-bit) of texts, as the tokenizer in ``path`` gives them."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = spec["pre_tokenizer"] or {}
        steps = steps.get("pretokenizers", [steps])
        normal = spec["normalizer"] or {}
        plain = {x["type"] for x in normal.get("normalizers", [normal] if normal else [])} <= {
            "NFC", "Lowercase", "Replace"}
        split = steps[0].get("type") if plain and not spec["truncation"] and not spec["padding"] else None
        #: What precedes a word that is encoded alone; None: only whole texts can be encoded.
        self.lead: str | None = None
        if split == "ByteLevel" and steps[0]["use_regex"] and not steps[0]["add_prefix_space"] and not normal:
            self.lead = " "
        elif split == "Split" and steps[0]["behavior"] == "Removed" and steps[0]["invert"]:
            self.lead = ""
        #: A special token to put between words: the tokenizer encodes what lies on either side alone.
        self.between = next(((t["content"], t["id"]) for t in spec["added_tokens"]
                             if t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"])), None)
        self.latin = latin_encoder(spec, self.lead) if self.lead is not None else None
        #: Words that tiktoken must not encode.
        self.added = "|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or "^.^"
        #: Ids of the words met lately, and of those met before them.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, some: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids."""
        mark, mark_id = self.between or ("", -1)
        alone = [w for w in some if mark in w]
        yield from zip(alone, self._encode([self.lead + w for w in alone]))
        rest = [w for w in some if mark not in w]
        groups = [rest[at:at + JOINED] for at in range(0, len(rest), JOINED)]
        for group, ids in zip(groups, self._encode([mark.join(self.lead + w for w in g) for g in groups])):
            marks = [at for at, token in enumerate(array("I", ids)) if token == mark_id]
            for word, start, end in zip(group, [-1, *marks], [*marks, len(ids) // 4]):
                yield word, ids[4 * start + 4:4 * end]

    def _remembered(self, some: list[str]) -> list[bytes]:
        """Ids of different words, from memory where they are known."""
        ids = {word: self.known.get(word) or self.older.get(word) for word in some}
        new = [word for word, found in ids.items() if found is None]
        for at in range(0, len(new), 10_000):
            ids.update(self._encode_words(new[at:at + 10_000]))
        self.known.update(ids)
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        return list(ids.values())

    def _word_ids(self, some: pa.Array) -> pa.Array:
        """Ids of different words."""
        latin = np.zeros(len(some), bool)
        if self.latin:
            fits = pc.and_not(pc.match_substring_regex(some, _LATIN), pc.match_substring_regex(some, self.added))
            latin = fits.to_numpy(zero_copy_only=False)
        others = pa.array(self._remembered(some.filter(pa.array(~latin)).to_pylist()), pa.large_binary())
        if not latin.any():
            return others
        place = np.where(latin, np.cumsum(latin) - 1, latin.sum() + np.cumsum(~latin) - 1)
        return pa.concat_arrays([self.latin(some.filter(pa.array(latin))), others]).take(pa.array(place))

    def encode(self, texts: list[str | None] | pa.Array) -> list[bytes]:
        """Ids of each text; NULL counts as empty."""
        whole = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        whole = pc.fill_null(whole.cast(pa.large_string()), "")
        if self.lead is None or not len(whole):
            return self._encode(whole.to_pylist())
        uneven = pc.match_substring_regex(whole, _UNEVEN)
        even = pc.split_pattern(whole.filter(pc.invert(uneven)), " ")
        cut = pa.concat_arrays([even, pa.array(map(words, whole.filter(uneven).to_pylist()), even.type)])
        starts = cut.offsets.to_numpy()
        # A text's first word has no space in front.
        first = self._encode(cut.values.take(pa.array(starts[:-1])).to_pylist())
        later = np.ones(len(cut.values), bool)
        later[starts[:-1]] = False
        numbered = cut.values.filter(pa.array(later)).dictionary_encode()
        if len(numbered):
            ids = self._word_ids(numbered.dictionary).take(numbered.indices)
            _, places, data = ids.buffers()
            edges = np.frombuffer(places, np.int64)[starts - np.arange(len(starts))].tolist()
            first = [a + data[start:end].to_pybytes() for a, start, end in zip(first, edges, edges[1:])]
        order = np.argsort(uneven.to_numpy(zero_copy_only=False), kind="stable")
        return [first[at] for at in np.argsort(order).tolist()]


@lru_cache(maxsize=4)
def encoder(path: str) -> WordEncoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    return WordEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
