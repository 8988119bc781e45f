"""Identify languages by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters.
A document belongs to the language whose ranks differ least from its own
(the out-of-place distance of Cavnar and Trenkle).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.text import slices

PROFILE_SIZE = 400
UNDETERMINED = "und"
_BITS = np.uint64(21)  # of one code point


@cache
def _letters() -> np.ndarray:
    """Lower-case letter of every code point; 0 for what is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(char.lower()[0])
    return table


def text_ngrams(text: str) -> np.ndarray:
    """Codes of all n-grams of one to three letters, with one blank at either end of each word."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.concatenate([[0], _letters()[points], [0]]).astype(np.uint64)
    letter = letters > 0
    letters = letters[letter | np.append(True, letter[:-1])]
    letter = letters > 0
    pairs = letters[:-1] | letters[1:] << _BITS
    threes = pairs[:-1] | letters[2:] << (_BITS + _BITS)
    return np.concatenate([letters[letter], pairs[letter[:-1] | letter[1:]], threes[letter[1:-1]]])


def ranked_ngrams(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes, most frequent first, ties by code."""
    codes, counts = np.unique(grams, return_counts=True)
    return codes[np.argsort(-counts, kind="stable")[:size]]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 8 << 20):
        langs = batch.column("lang")
        for lang in pc.unique(langs).to_pylist():
            texts = batch.column("text").filter(pc.equal(langs, lang)).to_pylist()
            codes, counts = np.unique(text_ngrams("\n".join(texts)), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(codes)).cast(pa.string()), pa.array(codes.view(np.int64)), pa.array(counts.astype(np.int64))],
                names=["lang", "ngram", "n"],
            )


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """The ``size`` most frequent n-grams of every language: lang, ngram, place (from 0).

    Uses every row of ``labelled`` (text, lang) in which both are given.
    """
    counts = (
        labelled.where("text is not null and lang is not null")
        .select("text", "lang")
        .mapInArrow(_count_ngrams, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    # Two steps, so that no task ranks all n-grams of a language.
    order = [F.desc("n"), F.col("ngram")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("ngram"), F.lit(64))).orderBy(*order)
    best = counts.withColumn("place", F.row_number().over(part)).where(F.col("place") <= size)
    return best.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(*order)) - 1).where(F.col("place") < size)


def _predictor(profiles: dict[str, list[int]], size: int):
    langs = sorted(profiles)
    known = np.unique(np.array([code for lang in langs for code in profiles[lang]], np.uint64))
    places = np.full((len(known) + 1, len(langs)), -1, np.int64)
    for k, lang in enumerate(langs):
        places[np.searchsorted(known, np.array(profiles[lang], np.uint64)), k] = np.arange(len(profiles[lang]))

    def predict(text: str | None) -> tuple[str, float]:
        own = ranked_ngrams(text_ngrams(text), size) if text else ()
        if not len(own) or not langs:
            return UNDETERMINED, 0.0
        at = np.searchsorted(known, own)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != own)] = len(known)
        theirs = places[at]
        away = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
        likeness = 1 - away / (size * len(own))
        best = int(np.argmin(away))
        return langs[best], float(likeness[best] / max(likeness.sum(), 1e-12))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [predict(text) for text in batch.column("row").field("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=["row", "lang_pred", "score"],
            )

    return stream


def identify_languages(docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Each document as struct ``row`` with lang_pred and score.

    ``lang_pred`` is a learned language, or ``und`` with score 0 where the
    text is null or has no letter.  ``score`` is the best language's share of
    the likeness to all languages, from 0 to 1; equal distances go to the
    language that sorts first.  The driver holds ``size`` n-grams a language.
    """
    learned: dict[str, list[int]] = {}
    for row in profiles.orderBy("lang", "place").toLocalIterator():
        learned.setdefault(row.lang, []).append(row.ngram)
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    schema = rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(_predictor(learned, size), schema)


def training_part(docs: DataFrame) -> DataFrame:
    """Documents that profiles may be learned from; a quarter, by a checksum of the id, is held out."""
    return docs.where(F.col("lang").isNotNull() & ~_held_out(F.col("doc_id")))


def _held_out(doc_id):
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred and score, with profiles of the documents not held out."""
    narrow = docs.select("doc_id", "text")
    found = identify_languages(narrow, learn_profiles(training_part(docs)))
    return found.select("row.doc_id", _held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with all their columns.

    Without a labelled document to learn from, all with a letter stay.
    """
    found = identify_languages(docs, learn_profiles(training_part(docs)))
    return found.where((F.col("lang_pred") != UNDETERMINED) | F.col("row.text").rlike(r"\p{L}")).select("row.*")
