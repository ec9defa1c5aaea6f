"""Quality rules learned as a decision list and applied as Spark conditional expressions.

Sequential covering: grow a conjunction of thresholds that singles out bad
documents, prune it on documents held back, keep it if it is precise, take
what it covers out of the sample, and go on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewlens.llm.documents import map_texts, sampled
from skewlens.llm.text_stats import FORM, form, repeated_lines, repeated_window_words

#: What a rule may test, as expressions on the statistics.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "echo_share": "n_echoes / greatest(n_words, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
    "short_word_share": "n_short / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines": "double(n_dup_lines)",
}
Rule = list[tuple[str, str, float]]


def statistics(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the counts that rules use; a null text has no words and no characters."""
    def start():
        def count(text):
            text = text or ""
            words = text.encode().split()
            return *form(text, words), repeated_lines(text), repeated_window_words(words)
        return count

    return map_texts(docs, list(keep), FORM + ", n_dup_lines long, n_repeat_words long", start)


def learn_rules(stats: pd.DataFrame, bad: np.ndarray, precision: float = 0.9) -> list[Rule]:
    """An ordered list of rules for rows with the columns ``MEASURES``; each accepts only bad rows, nearly.

    A third of the rows is held back for pruning.  A rule must reach
    ``precision`` on all rows still left and cover three bad ones; learning
    ends when none does.
    """
    values, rules = stats[list(MEASURES)].to_numpy(float), []
    bad = np.asarray(bad, bool)
    held = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    while (bad & left).sum() >= 3:
        rule = _grow(values, bad, left & ~held)
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=lambda r: _worth(_covered(values, r) & left & held, bad), default=[])
        hit = _covered(values, rule) & left
        if not rule or (bad & hit).sum() < max(3, precision * hit.sum()):
            break
        rules.append([(list(MEASURES)[k], sign, limit) for k, sign, limit in rule])
        left &= ~hit
    return rules


def _covered(values, rule):
    hit = np.ones(len(values), bool)
    for k, sign, limit in rule:
        hit &= values[:, k] > limit if sign == ">" else values[:, k] <= limit
    return hit


def _worth(hit, bad):
    """Smoothed precision."""
    return ((hit & bad).sum() + 1) / (hit.sum() + 2)


def _grow(values, bad, rows):
    rule = []
    while (rows & ~bad).any() and (rows & bad).any() and len(rule) < 4:
        base, best = np.log2((rows & bad).sum() / rows.sum()), (0.0,)
        for k in range(values.shape[1]):
            ends = np.quantile(values[rows & bad, k], np.linspace(0, 1, 11))  # few bad rows may lie beyond all other limits
            for limit in np.unique([*np.quantile(values[rows, k], np.linspace(0.005, 0.995, 100)), *ends, *np.nextafter(ends, -np.inf)]):
                above = values[:, k] > limit
                for sign, hit in ((">", rows & above), ("<=", rows & ~above)):
                    good_gain = (hit & bad).sum()
                    if good_gain and (gain := good_gain * (np.log2(good_gain / hit.sum()) - base)) > best[0]:
                        best = (gain, k, sign, float(limit))
        if len(best) == 1:
            break
        rule.append(best[1:])
        rows = rows & _covered(values, rule)
    return rule


def passes(rules: list[Rule]) -> Column:
    """False where a rule applies, tested in order; true elsewhere."""
    verdict = F
    for rule in rules:
        applies = F.expr(" AND ".join(f"({MEASURES[name]}) {sign} {limit!r}D" for name, sign, limit in rule))
        verdict = verdict.when(applies, F.lit(False))
    return verdict.otherwise(F.lit(True)) if rules else F.lit(True)


def judge(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 10_000, fewest_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Statistics of every document, base_failed, and kept.

    ``labels`` has doc_id and ``label`` (0 marks bad documents); about ``rows``
    labelled documents, chosen by a hash of doc_id, are used for learning.
    Without labels only the base rules hold: fewer than ``fewest_words`` words,
    or more than ``most_repeated`` % of them in repeated runs.
    """
    known = sampled(labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()), "doc_id", rows).groupBy("doc_id").agg(F.min(label).alias("label"))
    base = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    sample = (statistics(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), ("doc_id", "label")).where(~base)
              .select("doc_id", "label", *(F.expr(e).alias(name) for name, e in MEASURES.items())).orderBy("doc_id").toPandas())
    rules = learn_rules(sample, sample["label"].to_numpy() == 0)
    return statistics(docs).withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & passes(rules))
