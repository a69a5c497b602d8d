"""Quality rules: a decision list learned from labelled text statistics.

`text_statistics` measures each text, `learn_rules` covers the low-quality
labelled rows one conjunction of thresholds at a time, and `rejected_by` turns
the ordered rules into one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, sampled
from .words import IN_WORD, RADIX, SPACES, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PCT = 30
#: `n_fresh_words` counts distinct words within blocks of so many, so that its share does not fall with a text's length.
BLOCK = 64
#: Labelled rows that the rules are fitted on, about.
MAX_LABELLED = 20_000

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS)] = True
_FIRST_BYTE = np.array([b & 0xC0 != 0x80 for b in range(256)])

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_punct", "n_fresh_words")
_IS_UPPER = np.zeros(256, dtype=bool)
_IS_UPPER[65:91] = True
_IS_PUNCT = np.zeros(256, dtype=bool)
_IS_PUNCT[list(b"!?.,;:")] = True


def repeated_words(words: np.ndarray, width: int = WINDOW) -> int:
    """Words inside any `width`-word window that occurs at least twice, its first occurrence included."""
    windows = window_hashes(words, width)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    twice = np.zeros(len(windows), dtype=np.int32)
    twice[order[1:][same]] = 1
    twice[order[:-1][same]] = 1
    change = np.zeros(len(words) + 1, dtype=np.int32)
    change[: len(windows)] += twice
    change[width : width + len(windows)] -= twice
    return int(np.count_nonzero(np.cumsum(change[:-1])))


def measure(text: bytes) -> tuple[int, ...]:
    """The figures named in `COUNTS` for one text in UTF-8."""
    words = word_hashes(text)
    lines = [x for x in text.split(b"\n") if x.strip(SPACES)]
    by_byte = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    return (
        len(words),
        int(by_byte[IN_WORD & _FIRST_BYTE].sum()),
        int(by_byte[_IS_SYMBOL].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
        int(by_byte[_IS_UPPER].sum()),
        int(by_byte[_IS_PUNCT].sum()),
        len(np.unique(words + np.arange(len(words), dtype=np.uint64) // np.uint64(BLOCK) * np.uint64(RADIX))),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the `COUNTS` of each row's text. A null text counts as an empty one."""

    def run(batches):
        for batch in batches:
            rows = [measure(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column(1)]
            columns = np.array(rows, dtype=np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["doc_id", *COUNTS])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def features() -> dict[str, Column]:
    """Size-free ratios of the counts; 0 for a text without words."""
    per = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))
    return {
        "chars_per_word": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "repeated_share": per("n_repeat_words", "n_words"),
        "dup_lines_per_word": per("n_dup_lines", "n_words"),
        "upper_share": per("n_upper", "word_chars"),
        "punct_per_word": per("n_punct", "n_words"),
        "fresh_share": per("n_fresh_words", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        v = x[self.feature]
        return v > self.threshold if self.above else v <= self.threshold

    def column(self, made: dict[str, Column]) -> Column:
        v = made[self.feature]
        return v > F.lit(self.threshold) if self.above else v <= F.lit(self.threshold)


@dataclass(frozen=True)
class Rule:
    """Texts that meet every condition are of low quality with this precision on the fitting rows."""

    conditions: tuple[Condition, ...]
    precision: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return np.logical_and.reduce([c.holds(x) for c in self.conditions])


def _foil_gain(bad: np.ndarray, good: np.ndarray, bad0: int, good0: int) -> np.ndarray:
    before = np.log2((bad0 + 1e-9) / (bad0 + good0 + 1e-9))
    return np.where(bad > 0, bad * (np.log2((bad + 1e-9) / (bad + good + 1e-9)) - before), -np.inf)


def _best_condition(x: dict[str, np.ndarray], bad: np.ndarray, inside: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the largest information gain over the rows inside the rule so far."""
    best: tuple[float, Condition | None] = (1e-6, None)
    y = bad[inside]
    for name, values in x.items():
        v = values[inside]
        order = np.argsort(v, kind="stable")
        v, low = v[order], np.cumsum(y[order])
        cuts = np.flatnonzero(np.diff(v) > 0)  # between two different values
        if not len(cuts):
            continue
        n_low, bad_low = cuts + 1, low[cuts]
        for above, b, n in ((False, bad_low, n_low), (True, low[-1] - bad_low, len(v) - n_low)):
            gain = _foil_gain(b, n - b, int(low[-1]), len(v) - int(low[-1]))
            k = int(np.argmax(gain))
            if gain[k] > best[0]:
                best = float(gain[k]), Condition(name, above, float((v[cuts[k]] + v[cuts[k] + 1]) / 2))
    return best


def _pruned(conditions: list[Condition], x: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Drop final conditions for as long as the share of right decisions on the pruning rows does not fall."""

    def worth(c: list[Condition]) -> float:
        hit = Rule(tuple(c), 0).holds(x)
        p, n = np.count_nonzero(hit & bad), np.count_nonzero(hit & ~bad)
        return (p - n) / (p + n) if p + n else -1.0

    while len(conditions) > 1 and worth(conditions[:-1]) >= worth(conditions):
        conditions = conditions[:-1]
    return conditions


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9, min_covered: int = 5, seed: int = 7) -> list[Rule]:
    """Sequential covering of the `bad` rows.

    Each round grows a conjunction on two thirds of the rows not yet covered,
    prunes it on the other third, and keeps it if it is precise on both. It
    ends when no such rule covers `min_covered` more rows. Rows of one class
    only, or none, give an empty list.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), dtype=bool)
    rng = np.random.default_rng(seed)
    while np.count_nonzero(bad & left) >= min_covered:
        grow = left & (rng.random(len(bad)) < 2 / 3)
        inside, conditions = grow.copy(), []
        while np.count_nonzero(inside & ~bad):
            _, c = _best_condition(x, bad, inside)
            if c is None:
                break
            conditions.append(c)
            inside &= c.holds(x)
        if not conditions:
            break
        keep = left & ~grow
        conditions = _pruned(conditions, {k: v[keep] for k, v in x.items()}, bad[keep])
        hit = Rule(tuple(conditions), 0).holds(x) & left
        covered, precision = np.count_nonzero(hit & bad), np.count_nonzero(hit & bad) / max(1, np.count_nonzero(hit))
        if covered < min_covered or precision < min_precision:
            break
        rules.append(Rule(tuple(conditions), round(float(precision), 4)))
        left &= ~hit
    return rules


def fit_rules(stats: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, **options) -> list[Rule]:
    """Rules from labelled rows: label 0 is low quality, 1 is good, null is no label.

    About `max_labelled` rows, chosen by a hash of their id, are brought to the
    driver as a few numbers each.
    """
    made = features()
    chosen = sampled(labels.select(F.col("doc_id").cast("long"), "quality").where("quality IS NOT NULL"), "doc_id", max_labelled)
    rows = stats.join(chosen, "doc_id").select("doc_id", "quality", *[c.alias(k) for k, c in made.items()]).toPandas()
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    return learn_rules({k: rows[k].to_numpy(float) for k in made}, rows["quality"].to_numpy() == 0, **options)


def rejected_by(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that a row of statistics meets; null if it meets none."""
    made = features()
    out = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        hit = F.lit(True)
        for c in rule.conditions:
            hit = hit & c.column(made)
        out = F.when(hit, F.lit(k)).otherwise(out)
    return out


def quality_verdicts(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, **options) -> DataFrame:
    """Statistics and verdict of every document, one row each.

    `base_failed` marks texts that are too short or mostly repeat themselves;
    `rule` is the first learned rule that rejects the rest; `kept` is true if
    neither applies. Null and empty texts fail the base check. Repeated rows
    each get their own result, and extra columns of `docs` are ignored.
    """
    chosen = sampled(labels.where("quality IS NOT NULL"), "doc_id", max_labelled)
    labelled = docs.select("doc_id", "text").join(chosen.select("doc_id"), "doc_id", "left_semi")
    rules = fit_rules(text_statistics(labelled), chosen, max_labelled, **options)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    return (
        text_statistics(docs)
        .withColumn("base_failed", failed)
        .withColumn("rule", F.when(~failed, rejected_by(rules)))
        .withColumn("kept", ~failed & F.col("rule").isNull())
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document, with rules learned from the `labels` table."""
    return quality_verdicts(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
