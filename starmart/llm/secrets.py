"""Finding secrets (keys, tokens) in texts, with a forest that removes false alarms.

Long runs of key characters are candidates, each at every place where it stands.  A random forest,
trained on findings that people have labelled, looks at a candidate's length,
how often its characters change kind, how much of it is dictionary words, the
path it comes from and the words before it.  DataFrame expressions only.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An equals sign belongs to a candidate only as padding at its end, so ``NAME=value`` gives the value.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/=_-]))?"
#: Characters before a candidate that count as its neighbourhood.
NEIGHBOURHOOD = 40
#: Most frequent words of the labelled neighbourhoods that form the dictionary.
DICTIONARY_WORDS = 2000
#: Labelled findings the forest is trained on; of more, a random share of about this size.
TRAINING_ROWS = 20_000

# Words that announce a secret, words that announce other codes, and folders that hold made-up ones.
SECRET_WORDS = r"(?i)(secret|token|key|password|passwd|pwd|auth|bearer|credential)"
CODE_WORDS = r"(?i)(sha|md5|hash|commit|checksum|digest|uuid|version|order|card|phone|number|id)\b"
SAMPLE_PATHS = r"(?i)(test|example|sample|mock|doc|fixture)"

FEATURES = ["length", "changes", "variety", "digits", "words", "sample_path", "secret_word", "assigned", "code_word"]


def candidates(docs: DataFrame, id_col: str, text_col: str, path_col: str) -> DataFrame:
    """Every candidate at every place: id, path, ``candidate``, ``before``, ``start`` (from 1)."""
    text = F.col("text")
    # The text between the candidates tells where each one starts.
    steps = F.zip_with(F.transform("found", F.length), F.transform(F.split(text, CANDIDATE, -1), F.length),
                       lambda length, gap: F.struct(gap.alias("gap"), F.coalesce(length, F.lit(0)).alias("length")))
    ends = F.aggregate(steps, F.array(F.lit(1)), lambda done, step: F.concat(
        done, F.array(F.element_at(done, -1) + step["gap"] + step["length"])))

    def with_place(found: Column, at: Column) -> Column:
        start = F.get("ends", at + 1) - F.length(found)
        before = F.substring(text, F.greatest(start - NEIGHBOURHOOD, F.lit(1)),
                             F.least(start - 1, F.lit(NEIGHBOURHOOD)))
        return F.struct(found.alias("candidate"), before.alias("before"), start.alias("start"))

    runs = docs.select(F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"),
                       F.col(text_col).alias("text"),
                       F.regexp_extract_all(text_col, F.lit(CANDIDATE), F.lit(0)).alias("found"))
    placed = runs.where(F.size("found") > 0).withColumn("ends", ends)
    return placed.select("id", "path", F.explode(F.transform("found", with_place)).alias("_found")).select(
        "id", "path", "_found.*")


def _matches(pattern: str, text: Column) -> Column:
    """1.0 where ``text`` holds ``pattern``, else 0.0; NULL holds nothing."""
    return F.coalesce(text.rlike(pattern), F.lit(False)).cast("double")


def describe(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's features to rows with ``candidate``, ``before`` and ``path``."""
    text, before = F.col("candidate"), F.coalesce("before", F.lit(""))
    kinds = text
    for pattern, kind in (("[a-z]", "a"), ("[A-Z]", "B"), ("[0-9]", "0"), ("[^aB0]", "-")):
        kinds = F.regexp_replace(kinds, pattern, kind)
    runs = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1"))
    known = F.filter(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{3,}"), F.lit(0)),
                     lambda word: word.isin(dictionary))
    length = F.length(text)
    return found.withColumns({
        "length": length.cast("double"), "changes": (runs - 1) / length,
        "variety": F.size(F.array_distinct(F.split(text, ""))) / length,
        "digits": F.length(F.regexp_replace(text, "[^0-9]", "")) / length,
        "words": F.length(F.array_join(known, "")) / length,
        "sample_path": _matches(SAMPLE_PATHS, F.col("path")), "secret_word": _matches(SECRET_WORDS, before),
        "assigned": _matches(r"[=:]\s*[\"']?$", before), "code_word": _matches(CODE_WORDS, before)})


def neighbourhood_words(labelled: DataFrame) -> list[str]:
    """The most frequent words (three letters and more) of the labelled findings' neighbourhoods."""
    words = labelled.select(F.explode(F.regexp_extract_all(
        F.lower("before"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return [row["word"] for row in top.collect()]


def train_forest(labelled: DataFrame, dictionary: list[str]) -> PipelineModel:
    """Fit the forest on findings with ``candidate``, ``before``, ``path`` and ``is_secret``."""
    usable = labelled.where("candidate is not null and is_secret is not null")
    share = min(1.0, TRAINING_ROWS / max(usable.count(), 1))
    rows = usable.where(F.pmod(F.xxhash64("candidate", "before"), F.lit(1_000_000)) < share * 1_000_000)
    rows = describe(rows, dictionary).withColumn("label", F.col("is_secret").cast("double"))
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(numTrees=30, maxDepth=7, seed=7)]).fit(rows)


def find_secrets(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str = "source", at_least: float = 0.5) -> DataFrame:
    """Secrets in whole texts, without the candidates that the forest takes for something else.

    ``labelled`` holds earlier findings: ``candidate``, ``before`` (the text in
    front of it), ``path`` and ``is_secret``, of both kinds.  Returns one row
    per place of a secret: the id, ``start`` (from 1),
    ``length``, ``secret_sha256`` (never the secret itself) and
    ``probability``.  NULL and empty texts hold none; a NULL path or
    neighbourhood counts as empty.  Rows repeating an id are reported each.
    Findings of one kind, or none, teach nothing: every candidate is then
    reported, with probability NULL.
    """
    found = candidates(docs, id_col, text_col, path_col)
    kinds = labelled.where("candidate is not null and is_secret is not null").select("is_secret").distinct().count()
    if kinds == 2:
        dictionary = neighbourhood_words(labelled)
        scored = train_forest(labelled, dictionary).transform(describe(found, dictionary)).withColumn(
            "probability", vector_to_array("probability")[1]).where(F.col("probability") >= at_least)
    else:
        scored = found.withColumns({"length": F.length("candidate"), "probability": F.lit(None).cast("double")})
    return (scored.select(F.col("id").alias(id_col), "start", F.col("length").cast("int").alias("length"),
                    F.sha2("candidate", 256).alias("secret_sha256"), "probability"))
