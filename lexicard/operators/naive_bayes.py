"""Multinomial naive Bayes over token arrays, trained and applied with joins.

The model is a table of (token, label, weight) rows built by grouped counts,
so it is distributed like any other table and grows with the vocabulary,
not with the driver's memory. Scoring a document joins its token counts to
the model on the token and sums weights per (document, label).

With add-``alpha`` smoothing, log P(token | label) is
``log((n(token, label) + alpha) / (N(label) + alpha * V))``. A token never
seen with a label gets that label's default ``log(alpha / (N + alpha V))``,
so the model stores only observed pairs, as the difference from the
default; every label's score starts from its prior plus the document's
in-vocabulary token count times its default. Tokens outside the vocabulary
are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicard.sinks.workspace import ensure_checkpoint_dir


def text_tokens(*cols: Column) -> Column:
    """Word tokens and single letters of the lower-cased, space-joined texts.

    Words carry meaning in alphabetic scripts. Single letters identify the
    scripts written without spaces (Chinese, Japanese; they also tell
    simplified from traditional characters), syllable blocks of names made
    of rare words, and accented letters typical of one language.
    """
    text = F.lower(F.concat_ws(" ", *cols))
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    letters = F.filter(F.split(F.regexp_replace(text, r"[^\p{L}]+", ""), ""), lambda c: c != "")
    return F.concat(F.transform(words, lambda w: F.concat(F.lit("w:"), w)),
                    F.transform(letters, lambda c: F.concat(F.lit("c:"), c)))


class NaiveBayesModel:
    def __init__(self, weights: DataFrame, priors: dict, defaults: dict):
        self.weights = weights      # token, label, delta
        self.priors = priors        # label -> log prior
        self.defaults = defaults    # label -> log P(unseen token | label)

    def predict(self, docs: DataFrame, doc: str, tokens: str) -> DataFrame:
        """Most likely label per document; ties go to the smaller label."""
        counts = (docs.select(doc, F.explode(tokens).alias("token"))
                  .groupBy(doc, "token").agg(F.count(F.lit(1)).alias("c")))
        vocab = self.weights.select("token").distinct()
        known = counts.join(vocab, "token", "left_semi")
        per_doc = known.groupBy(doc).agg(F.sum("c").alias("n"))
        labels = sorted(self.priors)
        base_prior = F.create_map(*[x for lab in labels for x in (F.lit(lab), F.lit(self.priors[lab]))])
        base_default = F.create_map(*[x for lab in labels
                                      for x in (F.lit(lab), F.lit(self.defaults[lab]))])
        all_docs = docs.select(doc).distinct().join(per_doc, doc, "left")
        base = all_docs.select(doc, F.explode(F.array(*[F.lit(lab) for lab in labels])).alias("label"),
                               F.coalesce(F.col("n"), F.lit(0)).alias("n"))
        base = base.select(doc, "label", (F.element_at(base_prior, F.col("label"))
                                          + F.col("n") * F.element_at(base_default, F.col("label")))
                           .alias("score"))
        delta = (known.join(self.weights, "token")
                 .select(doc, "label", (F.col("c") * F.col("delta")).alias("score")))
        scores = base.unionByName(delta).groupBy(doc, "label").agg(F.sum("score").alias("score"))
        # Highest score first, then the smallest label.
        return scores.groupBy(doc).agg(
            F.min_by("label", F.struct((-F.col("score")).alias("s"), F.col("label"))).alias("label"))


def train(docs: DataFrame, label: str, tokens: str, alpha: float = 1.0,
          weight: str | None = None) -> NaiveBayesModel:
    """Fit token counts per label.

    ``weight`` names a column counting how many identical documents a row
    stands for, so repeated documents are tokenized once. The counts, with
    one extra row per label counting its documents, are the model: they are
    stored once in the shared checkpoint folder and every later step reads
    them from there. Only one row per label reaches the driver.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    w = F.col(weight) if weight else F.lit(1)
    per_token = docs.select(label, w.alias("_w"), F.explode(tokens).alias("token"))
    per_doc = docs.select(label, w.alias("_w"), F.lit(None).cast("string").alias("token"))
    counts = (per_token.unionByName(per_doc).groupBy("token", label)
              .agg(F.sum("_w").alias("n"))).checkpoint(eager=True)
    stats = counts.groupBy(label).agg(
        F.sum(F.when(F.col("token").isNotNull(), F.col("n"))).alias("tokens"),
        F.sum(F.when(F.col("token").isNull(), F.col("n"))).alias("docs")).collect()
    vocab_size = counts.where(F.col("token").isNotNull()).select("token").distinct().count()
    totals = {r[label]: r["tokens"] or 0 for r in stats}
    n_docs = sum(r["docs"] or 0 for r in stats)
    priors = {r[label]: math.log(r["docs"] / n_docs) for r in stats if r["docs"]}
    defaults = {lab: math.log(alpha / (totals[lab] + alpha * vocab_size)) for lab in priors}
    denom = F.create_map(*[x for lab in priors
                           for x in (F.lit(lab), F.lit(float(totals[lab] + alpha * vocab_size)))])
    weights = counts.where(F.col("token").isNotNull() & F.col(label).isin(list(priors))).select(
        "token", F.col(label).alias("label"),
        (F.log((F.col("n") + F.lit(alpha)) / F.element_at(denom, F.col(label)))
         - F.log(F.lit(alpha) / F.element_at(denom, F.col(label)))).alias("delta"))
    return NaiveBayesModel(weights, priors, defaults)
