"""Multinomial naive Bayes over word counts, as joins and aggregations.

The model is a table ``(word, label, weight)``; scoring a document sums the weights
of its words per label, so neither training nor scoring gathers a vocabulary or a
document in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def train_naive_bayes(doc_words: DataFrame, doc_labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit on ``(doc, word, n)`` and ``(doc, label)``.

    Returns the word table ``(word, label, weight)`` with ``weight`` the Laplace-
    smoothed log-probability minus that of an unseen word, and the label table
    ``(label, prior, unseen)`` with the log prior and the unseen-word log-probability.
    """
    labelled = doc_words.join(doc_labels, "doc")
    per_label = labelled.groupBy("label", "word").agg(F.sum("n").alias("c"))
    vocab = per_label.select("word").distinct().count()
    totals = per_label.groupBy("label").agg(F.sum("c").alias("t"))
    docs = doc_labels.groupBy("label").agg(F.count(F.lit(1)).alias("d"))
    n_docs = doc_labels.count()
    labels = docs.join(totals, "label", "left").select(
        "label",
        F.log(F.col("d") / F.lit(n_docs)).alias("prior"),
        (-F.log(F.coalesce(F.col("t"), F.lit(0)) + F.lit(vocab))).alias("unseen"),
    )
    # log((c + 1) / (t + V)) - log(1 / (t + V)) = log(c + 1)
    words = per_label.select("word", "label", F.log(F.col("c") + 1.0).alias("weight"))
    return words, labels


def predict_naive_bayes(doc_words: DataFrame, docs: DataFrame, words: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc, label)``: the most probable label of every row of ``docs``.

    The label table has one row per label (a handful), so it is read once and
    attached to every document as a literal array; documents without words get the
    label of largest prior.
    """
    table = labels.collect()
    choices = F.array(
        *[F.struct(F.lit(r["label"]).alias("label"), F.lit(r["prior"]).alias("prior"), F.lit(r["unseen"]).alias("unseen")) for r in table]
    )
    seen = doc_words.join(words, "word").groupBy("doc", "label").agg(F.sum(F.col("n") * F.col("weight")).alias("s"))
    sizes = doc_words.groupBy("doc").agg(F.sum("n").alias("size"))
    base = docs.select("doc").join(sizes, "doc", "left").select("doc", "size", F.inline(choices))
    scored = base.join(seen, ["doc", "label"], "left").select(
        "doc",
        "label",
        (F.col("prior") + F.coalesce(F.col("size"), F.lit(0)) * F.col("unseen") + F.coalesce(F.col("s"), F.lit(0.0))).alias(
            "score"
        ),
    )
    w = Window.partitionBy("doc").orderBy(F.col("score").desc(), F.col("label"))
    return scored.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("doc", "label")
