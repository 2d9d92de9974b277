"""Token ids, counts, files and packing against the tokenizer itself."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from tokenizers import Tokenizer

from starmart.llm.packing import pack_documents
from starmart.llm.token_counts import PrefixCounter, count_at, longest_within, prefix_tokens
from starmart.llm.token_files import BLOCK, read_token_set, write_token_set
from starmart.llm.tokens import WordEncoder, tokenizer_file

TEXTS = ["  a  b", " a", "a ", "a \n b", "a\n  b\n", "x<|endoftext|> y  <|endoftext|>z", "it'll 's 've  'll", "", " ",
         "   ", "a b  c", "é ́x", "İI ß ΑΣ", "日本語 のテキスト", "12 345",
         "a\x1c b\x85 c", "\t\ta  b", "!!! ??  !!", "<|endof<|endoftext|>", "-" * 40, "👩‍👩‍👧 x", "The same words, the same.",
         "q Ends.\nNext don'T we'LL a_b ¼x 12a3 ª ŉ q\0r naïve x<|endoftext|>y ſt K"]
SCHEMA = "doc_id long, text string, start string, length int, file string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 101, t, None, 1, "x") for i, t in enumerate([*TEXTS, None, "word " * 70_000, *["ab cd"] * 30])]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def encoded(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(name):
    encoder = WordEncoder(tokenizer_file(name))
    assert encoder.lead is not None
    for text, ids in zip(TEXTS, encoder.encode(TEXTS)):
        assert np.frombuffer(ids, "<u4").tolist() == encoded(name, text), repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_latin_words_of_a_batch_are_encoded_together(name):
    """Many different words cost one call, not one each, and no memory afterwards."""
    encoder, calls = WordEncoder(tokenizer_file(name)), []
    together = encoder.latin
    encoder.latin = lambda some: calls.append(len(some)) or together(some)
    texts = [" ".join(f"w{i * j}x" for j in range(50)) for i in range(1, 40)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoded(name, text)
    assert len(calls) == 1 and not encoder.known


def test_counts_of_every_prefix():
    counter = PrefixCounter(tokenizer_file("byte_bpe_50k.json"))
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for text in TEXTS:
        want = [len(tokenizer.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        steps = counter.prefix_steps(text)
        assert count_at(steps).tolist() == want, repr(text)
        assert longest_within(steps, 3) == max(i for i, n in enumerate(want) if n <= 3)


def test_token_counts(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = prefix_tokens(docs, tokenizer_file("byte_bpe_50k.json"), budget=5).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n = len(encoded("byte_bpe_50k.json", texts[row.doc_id]))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((texts[row.doc_id] or "").encode()), n, n > 5)
        assert count_at(row.steps)[-1] == n


def test_token_set_round_trip(spark, docs, tmp_out):
    path = f"{tmp_out}/set"
    write_token_set(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    rows = sorted(read_token_set(spark, path).collect(), key=lambda r: r.id)
    texts, at = {r.doc_id: r.text for r in docs.collect()}, 0
    assert [r.id for r in rows] == sorted(texts)
    for row in rows:
        want = [*encoded("word_bpe_49k.json", texts[row.id]), 2]
        assert (row.start, row.n_tokens) == (at, len(want))
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        at += len(want)
    assert at > BLOCK  # one document spans blocks


def test_packing(spark, docs):
    capacity = 64
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 0, capacity).collect()
    ends, total = {}, 0
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
        total += row.length
    assert max(ends.values()) <= capacity
    assert len(ends) <= -(-total // capacity) + 1
    for key, text in texts.items():
        ids, at = [*encoded("byte_bpe_50k.json", text), 0], 0
        for row in sorted((r for r in rows if r.doc_id == key), key=lambda r: r.piece):
            assert row.start == at and (row.length == capacity or row.piece == 0)
            assert row.ids_crc32 == checksum(ids[at:at + row.length])
            at += row.length
        assert at == len(ids)


def test_packed_ids_belong_to_their_pieces(spark, docs, monkeypatch):
    """Ids reach their pieces although they take no part in placing them."""
    handed, plain = [], DataFrame.mapInArrow
    monkeypatch.setattr(DataFrame, "mapInArrow", lambda df, *rest: handed.append(df.columns) or plain(df, *rest))
    rows = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 0, 64, with_ids=True).collect()
    assert all("ids" not in columns for columns in handed)
    assert len(rows) > docs.count()
    assert all((len(r.ids), zlib.crc32(r.ids)) == (4 * r.length, r.ids_crc32) for r in rows)


def test_empty_table(spark, docs, tmp_out):
    none = docs.where("false")
    assert pack_documents(none, tokenizer_file("byte_bpe_50k.json"), 0, 64).collect() == []
    assert prefix_tokens(none, tokenizer_file("byte_bpe_50k.json"), 5).collect() == []
    write_token_set(none, f"{tmp_out}/set", tokenizer_file("word_bpe_49k.json"), 2)
    assert read_token_set(spark, f"{tmp_out}/set").collect() == []
