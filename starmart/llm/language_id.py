"""Language identification by error-correcting output codes.

Each language has a codeword of +1 and -1.  One binary classifier over hashed
character n-grams learns each position of the codewords; a text's language is
the one whose codeword its classifiers' answers violate least, weighted by how
reliable each classifier is.  Texts whose two nearest codewords are almost
equally near are flagged as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.shared import few_rows

UNKNOWN = "und"
FEATURES = 1 << 13
#: Labelled rows the classifiers are fitted on, over all languages together.
SAMPLE_ROWS = 1600
#: Languages whose decoding loss is nearer than this to the best one's make a text ambiguous.
AMBIGUOUS = 0.1

_LATIN_LETTER = re.compile("[A-Za-z]")


@dataclass(frozen=True)
class LanguageModel:
    """Fitted classifiers: ``languages[i]`` has codeword ``codes[i]``."""

    languages: tuple[str, ...]
    codes: np.ndarray        # languages x bits, +1 or -1
    weights: np.ndarray      # features x bits
    bias: np.ndarray         # bits
    trust: np.ndarray        # bits; share of the decoding loss each classifier decides


def has_letters(text: str | None) -> bool:
    return bool(text) and (bool(_LATIN_LETTER.search(text)) or any(map(str.isalpha, text)))


def ngram_features(text: str) -> np.ndarray:
    """Unit-length vector of the text's hashed character bigrams and trigrams."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    pairs = chars[:-1] * np.uint32(0x9E3779B1) + chars[1:] * np.uint32(0x85EBCA77)
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + chars[2:]
    counts = np.zeros(FEATURES, np.float32)
    for grams in (pairs, triples):
        slots = (grams * np.uint32(0x27D4EB2F)) >> np.uint32(32 - 13)
        counts += np.bincount(slots.astype(np.int64), minlength=FEATURES)
    counts = np.sqrt(counts)
    return counts / max(float(np.linalg.norm(counts)), 1e-9)


def codewords(n: int) -> np.ndarray:
    """One codeword per language, any two far apart.

    Up to seven languages take every way of splitting them in two; more take
    the best of many pseudo-random codes.
    """
    if n == 1:
        return np.ones((1, 1), np.float32)
    if n <= 7:
        splits = np.arange(1, 2 ** (n - 1))
        bits = [(splits >> i) & 1 if i < n - 1 else np.zeros_like(splits) for i in range(n)]
        return np.where(np.array(bits) == 1, 1, -1).astype(np.float32)
    width, best, apart = 10 * int(np.ceil(np.log2(n))), None, -1.0
    for seed in range(200):
        code = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (n, width))
        nearest = width - (code @ code.T - 2 * width * np.eye(n)).max()
        if nearest > apart and np.all(np.abs(code.sum(0)) < n):
            best, apart = code, nearest
    return best


def fit_bits(x: np.ndarray, targets: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions for all codeword positions at once, by accelerated gradient steps."""
    w = np.zeros((x.shape[1], targets.shape[1]), np.float32)
    b = np.zeros(targets.shape[1], np.float32)
    last_w, last_b = w, b
    for step in range(steps):
        ahead = step / (step + 3)
        look_w, look_b = w + ahead * (w - last_w), b + ahead * (b - last_b)
        pull = -targets / (1 + np.exp(np.clip(targets * (x @ look_w + look_b), -30, 30))) / len(x)
        last_w, last_b = w, b
        w, b = look_w - 4.0 * (x.T @ pull + 1e-5 * look_w), look_b - 4.0 * pull.sum(0)
    return w, b


def labelled_sample(labelled: DataFrame, text_col: str, lang_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows, shared evenly between languages, chosen by a hash of the text; repeated texts count once."""
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()
                            & (F.col(lang_col) != UNKNOWN))
    sizes = usable.groupBy(F.col(lang_col).alias("_lang")).agg(F.count(F.lit(1)).alias("_n")).collect()
    if not sizes:
        return usable.select(text_col, lang_col)
    share = F.create_map(*[F.lit(v) for r in sizes for v in (r["_lang"], rows / len(sizes) / r["_n"])])
    draw = F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) / 1_000_000
    return usable.where(draw < share[F.col(lang_col)]).select(text_col, lang_col).distinct()


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on a sample of about ``sample_rows`` labelled rows (whole texts).

    Executors turn the sampled texts into feature vectors; only these reach
    the Spark driver.  Without labelled rows the model knows no language.
    """
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(lang, ngram_features(text).astype(np.float16).tobytes())
                    for text, lang in zip(batch.iloc[:, 0], batch.iloc[:, 1]) if has_letters(text)]
            yield pd.DataFrame(rows, columns=["lang", "x"])

    sample = labelled_sample(labelled, text_col, lang_col, sample_rows)
    rows = sorted(sample.mapInPandas(features, "lang string, x binary").collect())
    languages = tuple(sorted({r["lang"] for r in rows}))
    if not languages:
        none = np.zeros((0, 0), np.float32)
        return LanguageModel((), none, none, none, none)
    x = np.stack([np.frombuffer(r["x"], np.float16) for r in rows]).astype(np.float32)
    codes = codewords(len(languages))
    targets = codes[[languages.index(r["lang"]) for r in rows]]
    weights, bias = fit_bits(x, targets)
    right = ((x @ weights + bias) * targets > 0).mean(0)
    trust = np.maximum(right - 0.5, 1e-3)
    return LanguageModel(languages, codes, weights, bias, (trust / trust.sum()).astype(np.float32))


def decode(model: LanguageModel, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the nearest codeword, its score from 0 to 1, and whether another is about as near."""
    margins = x @ model.weights + model.bias
    loss = np.log1p(np.exp(np.clip(-margins[:, None, :] * model.codes, -30, 30))) @ model.trust
    odds = np.exp((loss.min(1, keepdims=True) - loss) * model.codes.shape[1])
    score = (odds / odds.sum(1, keepdims=True)).max(1)
    gaps = np.sort(loss, 1)
    close = gaps[:, 1] - gaps[:, 0] < AMBIGUOUS if loss.shape[1] > 1 else np.zeros(len(x), bool)
    return loss.argmin(1), score, close


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous``, reading nothing but each whole text.

    NULL texts, texts without a letter and every text under a model without
    languages are ``und`` with score 0.  All input columns and rows stay;
    columns of the three added names are replaced.
    """
    added = ["lang_pred", "score", "ambiguous"]
    kept = docs.drop(*added)
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            n = len(texts)
            lang, score, close = [UNKNOWN] * n, np.zeros(n), np.zeros(n, bool)
            known = [i for i, t in enumerate(texts) if model.languages and has_letters(t)]
            if known:
                best, score[known], close[known] = decode(model, np.stack([ngram_features(texts[i]) for i in known]))
                for i, k in zip(known, best):
                    lang[i] = model.languages[k]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lang, pa.string()), pa.array(score), pa.array(close)],
                names=[*batch.schema.names, *added])

    return kept.mapInArrow(predict, schema)
