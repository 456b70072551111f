"""Quality rules whose cutoffs are certified on labelled documents.

Each rule measures one defect of a text between 0 and 1 and rejects the documents above
a cutoff. The cutoffs of all rules are tightened together, along one sequence for each
stratum: a value comes earlier the more it abounds among documents labelled bad compared
with all documents. Documents labelled good don't shape the sequence, so they can judge it.
A place in it is certified when an exact binomial test rules out that the rules together
reject more than ``max_loss`` of good documents. Places are tested from loose to tight up
to the first failure, which needs no correction; the error probability is split over the
strata (Bonferroni). Of the certified places the one that best parts good from bad
documents is used. A stratum with too few labels gets no cutoffs and loses nothing.

Null and empty texts have no words, measure 0 and fail the fixed rules. Repeated
rows are judged alike; repeated labels count as often as they stand. Null strata
form a stratum of their own. Empty tables give empty results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.arrow import batch_udf, staged

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
STEPS = 200

# Share of symbols in the characters of words, of repeated lines, of repeated words.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    if len(words) < 4:
        return 0
    numbers = {w: k for k, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) > 2_000_000:  # three numbers no longer fit into 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    twice = times[window] > 1
    inside = np.zeros(len(words), dtype=bool)
    for k in range(3):
        inside[k : k + len(twice)] |= twice
    return int(inside.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def text_counts(text: Column) -> Column:
    """The numbers named in ``COUNTS`` for a text column, as a struct."""
    fields = pa.struct([(name, pa.int64()) for name in COUNTS])

    def start():
        return lambda texts: pa.array([dict(zip(COUNTS, count_text(t.as_py()))) for t in texts], fields)

    return batch_udf(start, f"struct<{','.join(f'{name}:long' for name in COUNTS)}>")(text)


def binomial_tail(n: int, most: int, rate: float) -> np.ndarray:
    """Probability of at most 0, 1, ... ``most`` hits in ``n`` draws that hit at ``rate``."""
    k = np.arange(1, most + 1)
    steps = np.log((n - k + 1) / k) + np.log(rate / (1 - rate))
    return np.minimum(np.exp(np.cumsum(np.r_[n * np.log1p(-rate), steps])).cumsum(), 1.0)


def certified_cutoff(good: np.ndarray, bad: np.ndarray, max_loss: float, error: float) -> int | None:
    """The best cutoff among those that surely reject at most ``max_loss`` of good documents.

    ``good`` and ``bad`` count labelled documents by level 0 to ``STEPS``; a cutoff
    rejects the levels above it.
    """
    n, n_bad = int(good.sum()), max(1, int(bad.sum()))
    lost = n - np.cumsum(good)
    chances = binomial_tail(n, int(max_loss * n), max_loss)
    best, best_gain = None, 0.0
    for cutoff in range(len(good) - 1, -1, -1):
        if lost[cutoff] >= len(chances) or chances[lost[cutoff]] > error:
            break
        gain = bad[cutoff + 1 :].sum() / n_bad - lost[cutoff] / max(1, n)
        if gain > best_gain:
            best, best_gain = cutoff, gain
    return best


def _step(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.least(F.ceil(STEPS * F.col(part) / F.greatest(F.col(whole), F.lit(1))), F.lit(STEPS)).cast("int")


def suspicion(bad: np.ndarray, every: np.ndarray) -> np.ndarray:
    """The level, 0 to ``STEPS``, of each step of a rule: how much bad documents abound from there on.

    A level never falls with the step, so a text that measures worse is never less suspicious.
    """
    among_bad, among_all = (np.cumsum(n[::-1])[::-1] / max(1, n.sum()) for n in (bad, every))
    share = among_bad / np.maximum(among_bad + among_all, 1e-300)
    return np.floor(STEPS * np.maximum.accumulate(share)).astype(int)


def certify(judged: DataFrame, max_loss: float = 0.02, error: float = 0.05) -> DataFrame:
    """A row for each stratum with the cutoff of each rule, null where none is certified.

    ``judged`` has ``stratum``, the text counts and ``good``, true or false by label and
    null without one. Only counts by stratum, rule and step reach the Spark driver.
    """
    spark = judged.sparkSession
    rows = staged(judged.select("stratum", "good", *[_step(r).alias(r) for r in RULES]), "rule-steps")
    number = [F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"), F.count("*").alias("every")]
    levels: dict[str, dict[str, np.ndarray]] = {}
    for rule in RULES:
        for row in rows.groupBy("stratum", F.col(rule).alias("step")).agg(*number).collect():
            counts = levels.setdefault(row.stratum, {r: np.zeros((2, STEPS + 1), dtype=np.int64) for r in RULES})
            counts[rule][:, row.step] = row.bad, row.every
    levels = {stratum: {r: suspicion(*counts[r]) for r in RULES} for stratum, counts in levels.items()}
    table = spark.createDataFrame(
        [(stratum, *(own[r].tolist() for r in RULES)) for stratum, own in levels.items()],
        f"stratum string, {', '.join(f'{r}_levels array<int>' for r in RULES)}",
    )
    level = F.greatest(*[F.col(f"{r}_levels")[F.col(r)] for r in RULES])
    found = {stratum: np.zeros((2, STEPS + 1), dtype=np.int64) for stratum in levels}
    labelled = rows.where("good IS NOT NULL").join(F.broadcast(table), "stratum")
    for row in labelled.groupBy("stratum", level.alias("level")).agg(*number).collect():
        found[row.stratum][:, row.level] = row.good, row.bad
    cutoffs = []
    for stratum, (good, bad) in found.items():
        top = certified_cutoff(good, bad, max_loss, error / len(found))
        # A rule keeps the steps whose level isn't above the certified one.
        keeps = [None if top is None else int(np.searchsorted(levels[stratum][r], top, side="right")) - 1 for r in RULES]
        cutoffs.append((stratum, *keeps))
    return spark.createDataFrame(cutoffs, f"stratum string, {', '.join(f'{r} int' for r in RULES)}")


def apply_rules(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang",
    max_loss: float = 0.02, error: float = 0.05,
) -> DataFrame:
    """The key, text counts, ``base_failed`` and ``kept`` of each row of ``docs``.

    ``labels`` has the key and ``quality``, 1 for good documents and 0 for bad ones.
    """
    counted = docs.select(
        docs[key].alias("key"),
        F.coalesce(docs[stratum].cast("string"), F.lit("")).alias("stratum"),
        text_counts(docs[text]).alias("c"),
    ).select("key", "stratum", "c.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = staged(counted.withColumn("base_failed", failed), "text-counts")
    marks = labels.where(labels["quality"].isNotNull()).select(
        labels[key].alias("key"), (labels["quality"] == 1).alias("good")
    )
    cutoffs = certify(rows.where(~F.col("base_failed")).join(marks, "key", "left"), max_loss, error)
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | F.coalesce(_step(rule) > F.col(rule), F.lit(False))
    return rows.join(cutoffs, "stratum", "left").select(
        F.col("key").alias(key), *COUNTS[:5], "base_failed", (~(F.col("base_failed") | rejected)).alias("kept")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and verdict of every document, with cutoffs certified for each language."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    return apply_rules(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
