"""Text quality by a sparse ensemble of rules.

A forest of shallow trees is grown over a few statistics of each text. Every path from a
root is a rule, a conjunction of bounds. A lasso-penalised logistic regression keeps
the rules that matter, and what remains is one Column expression: scoring a corpus
needs neither the forest nor Python.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioflow.llm.labelled import labelled_sample

#: Most labelled documents of each class that are learned from.
MOST_ROWS = 5000
TREES, DEPTH, LASSO = 20, 3, 0.002

Rule = tuple[tuple[int, bool, float], ...]


def statistics(text: Column | str) -> dict[str, Column]:
    """What the rules look at; every value is defined for empty and NULL texts."""
    column = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    size = F.greatest(F.length(column), F.lit(1))
    words, lines = F.split(column, " "), F.split(column, "\n")

    def share(pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern)) / size

    return {
        "length": F.log(size.cast("double")),
        "word_length": size / F.size(words),
        "capitals": share(r"\p{Lu}"),
        "digits": share("[0-9]"),
        "symbols": share(r"[^\p{L}\p{N}\s.,]"),
        "stops": share(r"[.,]"),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


def tree_rules(tree: str) -> set[Rule]:
    """The paths of a printed decision tree as ``(feature, above, bound)`` conjunctions."""
    rules, path = set(), []
    for line in tree.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)", line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth]
            path.append((depth, (int(found[2]), found[3] == ">", float(found[4]))))
            rules.add(tuple(sorted(condition for _, condition in path)))
    return rules


def _holds(rule: Rule, values: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, [values[f] > bound if above else values[f] <= bound for f, above, bound in rule])


def fit_rules(sample: DataFrame) -> tuple[float, list[tuple[float, Rule]]]:
    """``(intercept, [(weight, rule)])`` from ``text`` and ``label``; only rules with a weight."""
    names = list(statistics("text"))
    rows = sample.select(F.col("label").cast("double").alias("label"), *[c.alias(n) for n, c in statistics("text").items()])
    rows = rows.withColumn("features", array_to_vector(F.array(*names))).persist()
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=64, featureSubsetStrategy="onethird", seed=1).fit(rows)
    rules = sorted(set().union(*[tree_rules(tree.toDebugString) for tree in forest.trees]))
    if not rules:
        rows.unpersist()
        return 0.0, []
    held = F.array(*[_holds(rule, [F.col(n) for n in names]).cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60)
    model = lasso.fit(rows.select("label", array_to_vector(held).alias("features")))
    rows.unpersist()
    weighted = [(float(w), rule) for w, rule in zip(model.coefficients, rules, strict=True) if abs(w) > 1e-6]
    return float(model.intercept), weighted


def quality_scorer(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", most_rows: int = MOST_ROWS):
    """Learn from labelled documents; returns a function ``docs -> docs`` that adds ``score``.

    ``labels`` has ``key`` and ``quality`` (0 or 1); at most ``most_rows`` documents of each
    class are used. The score, from 0 to 1, is higher where label 1 is likelier. NULL
    and empty texts are scored like any other. Without labelled documents of both
    classes every score is 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", most_rows, key, text)
    both = sample.agg(F.min("label"), F.max("label")).first()
    intercept, rules = fit_rules(sample) if tuple(both) == (0, 1) else (0.0, [])
    names = {n: f"_{n}" for n in statistics(text)}

    def score(rows: DataFrame) -> DataFrame:
        measured = rows.withColumns({names[n]: c for n, c in statistics(text).items()})
        values = [F.col(n) for n in names.values()]
        weights = [F.when(_holds(rule, values), weight).otherwise(0.0) for weight, rule in rules]
        total = reduce(lambda a, b: a + b, weights, F.lit(intercept))
        return measured.withColumn("score", 1 / (1 + F.exp(-total))).drop(*names.values())

    return score
