"""Language identification by compression.

Each language has a raw-content dictionary made of sample texts. A text is
compressed with each dictionary in turn; the language that makes it smallest
is its prediction, and a narrow lead over the runner-up is a rejection.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import documents, in_holdout

UNKNOWN = "und"
#: Labelled texts sampled for each language, at most, and characters taken from each.
MAX_TEXTS = 400
EXCERPT = 280
#: Texts are compressed in pieces of so many characters, so that the lead does not depend on their length.
PIECE = 4096
LEVEL = 6
#: Least lead over the runner-up, as a share of the runner-up's size, for an accepted prediction.
MIN_MARGIN = 0.003
#: How sharply relative size differences turn into a score.
SHARPNESS = 40.0

RESULT = "struct<lang:string, score:double, margin:double, accepted:boolean>"

_NO_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")


def letters(text: str) -> str:
    """The words of a text in lower case, without numbers and symbols; nothing if it has no letter."""
    words = _NO_LETTERS.sub(" ", text.lower()).strip()
    return words if _LETTER.search(words) else ""


def fit_dictionaries(labelled: DataFrame, max_texts: int = MAX_TEXTS, excerpt: int = EXCERPT) -> dict[str, bytes]:
    """One dictionary per value of `lang`, from the columns doc_id, text and lang.

    The sample holds the middle of at most `max_texts` texts of each language,
    taken in the order of a hash of their id; equal ones of one id count once.
    Rows without text or lang are left out. The texts are read only for the
    sampled rows.
    """
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("lang").orderBy("h", "doc_id")
    chosen = (
        usable.select("doc_id", "lang", F.xxhash64("doc_id").alias("h"))
        .withColumn("n", F.dense_rank().over(order))
        .where(F.col("n") <= max_texts)
        .select("doc_id", "lang")
        .distinct()
    )
    middle = F.expr(f"substring(text, greatest(1, length(text) div 2 - {excerpt // 2}), {excerpt})")
    parts_of = usable.join(chosen, ["doc_id", "lang"], "left_semi").select("lang", middle.alias("part"), "doc_id").where(r"part RLIKE '\\p{L}'").distinct()
    first = Window.partitionBy("lang").orderBy("doc_id", "part")
    rows = parts_of.withColumn("n", F.row_number().over(first)).where(F.col("n") <= max_texts).orderBy("lang", "n").collect()
    parts: dict[str, list[str]] = {}
    for r in rows:
        if words := letters(r.part):
            parts.setdefault(r.lang, []).append(words)
    return {lang: " ".join(p).encode() for lang, p in parts.items()}


class Compressors:
    """The dictionaries, ready for use in one Python worker."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.langs = sorted(dictionaries)
        self.each = []
        for lang in self.langs:
            d = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=LEVEL)
            self.each.append(zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_checksum=False, write_dict_id=False))

    def sizes(self, words: str) -> np.ndarray:
        pieces = [words[i : i + PIECE].encode() for i in range(0, len(words), PIECE)]
        return np.array([sum(len(c.compress(p)) for p in pieces) for c in self.each], dtype=float)

    def predict(self, text: str | None, min_margin: float) -> tuple[str, float, float, bool]:
        words = letters(text) if text else ""
        if not words or not self.langs:
            return UNKNOWN, 0.0, 0.0, False
        sizes = self.sizes(words)
        best = int(np.argmin(sizes))  # of equal sizes, the first language by name
        score = 1.0 / float(np.exp(-SHARPNESS * (sizes / sizes[best] - 1.0)).sum())
        if len(sizes) == 1:
            return self.langs[best], score, 1.0, True
        second = float(np.partition(sizes, 1)[1])
        margin = (second - sizes[best]) / second
        return self.langs[best], score, float(margin), bool(margin >= min_margin)


def language_of(dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Callable[[Column], Column]:
    """A column function: text to (lang, score, margin, accepted), for whole texts.

    A text that is null or has no letter is `und` with score 0 and is not accepted.
    """
    ready: list[Compressors] = []

    @F.arrow_udf(RESULT)
    def predict(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(Compressors(dictionaries))
        rows = [ready[0].predict(t.as_py(), min_margin) for t in texts]
        columns = zip(*rows) if rows else [[]] * 4
        kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "score", "margin", "accepted"])

    return predict


def languages(docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
    """Predicted language of every document, learned from the rows that are not held out.

    One row per input row: doc_id, held_out, lang_pred (the smallest language
    even when the lead is narrow), score, margin and accepted. Extra columns of
    `docs` are ignored; without labelled rows every text is `und`.
    """
    held_out = in_holdout("doc_id", 4, 2)
    predict = language_of(fit_dictionaries(docs.where(~held_out)), min_margin)
    out = docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("found"))
    return out.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.margin", "found.accepted")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of the `documents` table."""
    return languages(documents(spark, folder))
