"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of every labelled text, per language, in a table of fixed size.
Prediction sends that table's log-probabilities to the executors and adds them up for whole
batches of texts at once.

Defined results:

* a text that is null or has no letter is ``und`` with score 0;
* so is every text when no labelled text has a letter;
* equally likely languages: the first in alphabetical order wins;
* an empty table gives an empty result; further columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.shingles import mix, text_bytes
from sluice.llm.staging import bound_batches
from sluice.sources.tables import read_table

UNDETERMINED = "und"
#: Rows of the table of counts: n-grams are hashed into so many buckets.
BUCKETS = 1 << 15
#: Lengths of the n-grams, in bytes of the lower-cased text.
SIZES = (1, 2, 3, 4)
#: Most languages a model may have; the table sent to executors has BUCKETS rows of so many.
MAX_LANGUAGES = 512
_CHUNK = 1 << 17


def _folded() -> np.ndarray:
    """Bytes as n-grams see them: A-Z in lower case, white space and digits as one space."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[[*range(0x09, 0x0E), *range(ord("0"), ord("9") + 1)]] = 0x20
    return table


_FOLDED = _folded()


def _buckets(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram size, the bucket of the n-gram that begins at each byte."""
    codes = _FOLDED[part].astype(np.uint32)
    gram = np.zeros(len(part), np.uint32)
    for n in range(1, max(SIZES) + 1):
        if len(part) < n:
            return
        gram = (gram[: len(part) - n + 1] << np.uint32(8)) | codes[n - 1 :]
        if n in SIZES:
            hashed = (gram + np.uint32(n)) * np.uint32(0x9E3779B1)
            yield n, (hashed ^ (hashed >> np.uint32(15))) % np.uint32(BUCKETS)


def _pieces(starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each text in pieces of bounded length that overlap by the longest n-gram less one."""
    for i, (s, e) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)):
        for at in range(s, e, _CHUNK):
            yield i, at, min(e, at + _CHUNK)


@dataclass(frozen=True)
class LanguageModel:
    """``log_probabilities`` has a row per bucket and a column per language."""

    languages: list[str]
    log_probabilities: np.ndarray
    log_priors: np.ndarray


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the n-grams of all rows with a language and a letter in the text.

    Each task adds up its own rows in one table per language; the tables are then added up by
    slices, so that what reaches the driver is one table, whatever the input's size.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    slices, width = 64, BUCKETS // 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        waiting: dict[str, list[np.ndarray]] = {}

        def add(name: str, least: int) -> None:
            if sum(map(len, waiting[name])) > least:
                table = tables.setdefault(name, np.zeros(BUCKETS, np.int64))
                table += np.bincount(np.concatenate(waiting.pop(name)), minlength=BUCKETS)

        for batch in batches:
            data, starts = text_bytes(batch.column(0))
            langs = batch.column(1).to_pylist()
            for name in langs:
                documents[name] = documents.get(name, 0) + 1
            for i, s, e in _pieces(starts):
                waiting.setdefault(langs[i], []).extend(b for _, b in _buckets(data[s:e]))
                add(langs[i], 8 * BUCKETS)
        for name in list(waiting):
            add(name, 0)
        for name, table in tables.items():
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([name] * slices),
                    pa.array(range(slices), pa.int32()),
                    pa.array(table.reshape(slices, width).tolist(), pa.list_(pa.int64())),
                    pa.array([documents[name]] + [0] * (slices - 1), pa.int64()),
                ],
                names=["lang", "slice", "counts", "documents"],
            )

    counted = rows.select(text, lang).mapInArrow(
        count, "lang string, slice int, counts array<bigint>, documents bigint"
    )
    summed = (
        counted.select("lang", "slice", "documents", F.posexplode("counts").alias("k", "n"))
        .groupBy("lang", "slice", "k")
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("k") == 0, F.col("documents"))).alias("documents"))
        .where((F.col("n") > 0) | (F.col("documents") > 0))
    )
    languages = sorted(r[0] for r in rows.select(lang).distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    table, priors = np.zeros((BUCKETS, len(languages))), np.zeros(len(languages))
    column = {name: i for i, name in enumerate(languages)}
    got = summed.toPandas()
    which = got["lang"].map(column).to_numpy(np.int64)
    table[(got["slice"] * width + got["k"]).to_numpy(np.int64), which] = got["n"]
    np.add.at(priors, which, got["documents"].fillna(0).to_numpy(float))
    smoothed = table + 0.5
    return LanguageModel(
        languages,
        np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32),
        np.log(priors / max(priors.sum(), 1)),
    )


def predict(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language given the whole text."""
    spark = df.sparkSession
    bound_batches(spark)
    names = [c for c in df.columns if c not in ("lang_pred", "score")]
    if not model.languages:
        return df.select(*names, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def best(texts):
        import pandas as pd

        m = sent.value
        data, starts = text_bytes(pa.array(texts, pa.large_string(), from_pandas=True))
        sums = np.tile(m.log_priors, (len(texts), 1))
        for i, s, e in _pieces(starts):
            for _, bucket in _buckets(data[s:e]):
                counts = np.bincount(bucket, minlength=BUCKETS) if e - s > BUCKETS else None
                if counts is None:
                    sums[i] += m.log_probabilities[bucket].sum(axis=0, dtype=np.float64)
                else:
                    sums[i] += counts @ m.log_probabilities
        chosen = sums.argmax(axis=1)
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        return pd.DataFrame(
            {"lang_pred": [m.languages[i] for i in chosen], "score": 1 / odds.sum(axis=1)}
        )

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (
        df.select(*names, best(F.when(letters, F.col(text))).alias("__best"), letters.alias("__letters"))
        .withColumn("lang_pred", F.when(F.col("__letters"), F.col("__best.lang_pred")).otherwise(UNDETERMINED))
        .withColumn("score", F.when(F.col("__letters"), F.col("__best.score")).otherwise(0.0))
        .drop("__best", "__letters")
    )


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document belongs to the quarter that no model is trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, by a model of the documents not held out."""
    documents = read_table(spark, base_dir, "documents")
    model = train(documents.where(~F.coalesce(held_out(), F.lit(False))))
    return predict(documents.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")


def stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language of the labelled ones; texts without one (no letter in them, or
    no language clearly ahead) go. Without any labelled text, all that have a letter stay."""
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The other columns may have the names that a prediction has.
    judged = predict(docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("own")), model)
    kept = judged.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.5))
    return kept.select(*[c if c == "text" else F.col("own")[c].alias(c) for c in docs.columns])
