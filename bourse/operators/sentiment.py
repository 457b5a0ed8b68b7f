"""Headline sentiment scoring with a pluggable model.

``score_titles`` runs a scorer on executors through an iterator pandas UDF: the
model is built once per task by a factory and fed Arrow batches of titles, so
the driver never sees the titles and the model is never re-created per row.

A scorer is any callable ``list[str] -> list[(label, probability)]`` with labels
``positive``, ``negative`` or ``neutral``. ``lexicon_scorer`` is a small
deterministic word-list scorer meant for tests and dry runs; it is not a
financial language model. ``onnx_scorer`` adapts a user-supplied ONNX sequence
classifier with its tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..session import ship_package
from ..functions.signals import signed_sentiment
from ..functions.time import utc_date

LABELS = ("positive", "negative", "neutral")

# Word lists of the test scorer: common headline verbs and nouns of good and bad news.
POSITIVE_WORDS = ("gains", "gain", "surge", "surges", "beats", "beat", "raises", "raise", "rally",
                  "rallies", "rise", "rises", "record", "strong", "upgrade", "bonus", "dividend",
                  "profit", "growth", "buyback", "launch", "deal", "steady")
NEGATIVE_WORDS = ("misses", "miss", "weak", "plunge", "plunges", "slump", "slumps", "fall", "falls",
                  "loses", "loss", "cuts", "cut", "probe", "downgrade", "default", "fraud", "decline")


def lexicon_scorer(positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS) -> Callable:
    """A deterministic word-count scorer (for tests; not a trained model)."""
    pos, neg = frozenset(positive), frozenset(negative)

    def score(titles: list[str]) -> list[tuple[str, float]]:
        out = []
        for t in titles:
            words = [w.strip(".,:;!?'\"()").lower() for w in (t or "").split()]
            p = sum(w in pos for w in words)
            n = sum(w in neg for w in words)
            total = p + n
            if p == n:
                out.append(("neutral", 1.0 / 3.0 + 2.0 / 3.0 / (1.0 + total)))
            elif p > n:
                out.append(("positive", 0.5 + 0.5 * (p - n) / total))
            else:
                out.append(("negative", 0.5 + 0.5 * (n - p) / total))
        return out

    return score


def onnx_scorer(model_path: str, tokenizer_path: str, labels=LABELS, max_length: int = 128) -> Callable:
    """Adapter for an ONNX sequence classifier and a ``tokenizers`` JSON tokenizer.

    ``labels`` names the model's output classes in order. Inputs longer than
    ``max_length`` tokens are split into windows and their logits averaged, so
    a long headline is scored in full.
    """
    import numpy as np
    import onnxruntime as ort
    from tokenizers import Tokenizer

    session = ort.InferenceSession(model_path)
    tok = Tokenizer.from_file(tokenizer_path)
    names = {i.name for i in session.get_inputs()}

    def run(ids: list[int]):
        arr = np.asarray([ids], dtype=np.int64)
        feed = {"input_ids": arr}
        if "attention_mask" in names:
            feed["attention_mask"] = np.ones_like(arr)
        if "token_type_ids" in names:
            feed["token_type_ids"] = np.zeros_like(arr)
        return session.run(None, feed)[0][0]

    def score(titles: list[str]) -> list[tuple[str, float]]:
        out = []
        for t in titles:
            ids = tok.encode(t or "").ids or [0]
            logits = np.mean([run(ids[i:i + max_length]) for i in range(0, len(ids), max_length)], axis=0)
            probs = np.exp(logits - logits.max())
            probs = probs / probs.sum()
            k = int(np.argmax(probs))
            out.append((labels[k], float(probs[k])))
        return out

    return score


def score_titles(df: DataFrame, make_scorer: Callable[[], Callable] = lexicon_scorer,
                 title: str = "title", batch_size: int = 10) -> DataFrame:
    """Add ``label``, ``score`` and the signed ``sentiment_score`` for each title."""

    ship_package(df.sparkSession)
    @pandas_udf("label string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = make_scorer()
        for titles in batches:
            labels, probs = [], []
            values = titles.tolist()
            for i in range(0, len(values), batch_size):
                for lab, p in scorer(values[i:i + batch_size]):
                    labels.append(lab)
                    probs.append(p)
            yield pd.DataFrame({"label": labels, "score": probs})

    out = df.withColumn("__s", classify(F.col(title)))
    return (out.withColumn("label", F.col("__s.label")).withColumn("score", F.col("__s.score"))
            .drop("__s").withColumn("sentiment_score", signed_sentiment("label", "score")))


def latest_scores(scorer_output: DataFrame) -> DataFrame:
    """Per URL, the signed value of the latest usable classification (largest on ties)."""
    usable = scorer_output.filter(F.col("label").isNotNull() & F.col("score").isNotNull())
    s = usable.withColumn("signed", signed_sentiment("label", "score"))
    return s.groupBy("url").agg(F.max(F.struct("scored_at", "signed")).alias("b")).select(
        "url", F.col("b.signed").alias("signed"))


def apply_scores(news: DataFrame, scorer_output: DataFrame) -> DataFrame:
    """Stored articles with returned classifications written on as signed scores.

    Articles without a usable classification keep their stored value. Applying
    the same classifications again changes nothing.
    """
    s = latest_scores(scorer_output)
    j = news.join(s, "url", "left")
    return j.select(*[F.coalesce("signed", "sentiment_score").alias("sentiment_score")
                      if c == "sentiment_score" else F.col(c) for c in news.columns])


def unscored(news: DataFrame, zero_is_unscored: bool = True) -> DataFrame:
    """Articles still needing a score: NULL, or 0.0 where older rows used it as a placeholder."""
    cond = F.col("sentiment_score").isNull()
    if zero_is_unscored:
        cond = cond | (F.col("sentiment_score") == 0.0)
    return news.filter(cond)


def daily_sentiment(news: DataFrame) -> DataFrame:
    """Mean stored score per symbol and UTC calendar day; zeros count, NULLs do not."""
    return (news.filter(F.col("published_date").isNotNull())
            .groupBy("symbol", utc_date("published_date").alias("date"))
            .agg(F.avg("sentiment_score").alias("daily_sentiment")))


def signed(label: Column, score: Column) -> Column:
    return signed_sentiment(label, score)
