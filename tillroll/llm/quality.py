"""Text quality by a factorisation machine.

A document is described by hashed words and by structure statistics of its whole text:
how much of it is punctuation, capitals, digits or repeated words, and how long its words
and lines are. The machine weighs every feature and, through a short vector for each, every
pair of features; the sum-of-squares identity makes a score take linear time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, MinMaxScaler, Normalizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

_STATISTICS = ("symbols", "capitals", "digits", "marks", "word_length", "distinct_words", "repeats", "line_length",
               "pipes", "log_length")
_HIDDEN = "_quality_"


def _share(others: str, text: Column) -> Column:
    """Share of a text's characters that are left when runs of all others are taken out."""
    return F.length(F.regexp_replace(text, others, "")) / F.greatest(F.length(text), F.lit(1))


def features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the words and structure statistics of each whole text, under hidden names."""
    t = F.coalesce(F.col(text), F.lit(""))
    words = F.col(_HIDDEN + "words")
    n = F.greatest(F.size(words), F.lit(1))
    # Distinct words are compared with what prose of that length has, which grows as a power of it.
    distinct = F.size(F.array_distinct(words))
    stats = {
        "symbols": _share(r"[^#$%&*|@<>{}\[\]~^\\=+]+", t),
        "capitals": _share(r"\P{Lu}+", t), "digits": _share(r"[^0-9]+", t),
        "marks": _share(r"[^!?.,;:]+", t),
        "word_length": F.least(F.length(t) / n / 20, F.lit(1.0)),
        "distinct_words": distinct / n, "repeats": 1 - distinct / F.pow(n, F.lit(0.85)),
        "line_length": F.least(F.log1p(F.length(t) / (1 + F.length(t) - F.length(F.translate(t, "\n", "")))) / 10, F.lit(1.0)),
        "pipes": F.least((F.length(t) - F.length(F.translate(t, "|", ""))) / n, F.lit(1.0)),
        "log_length": F.least(F.log1p(F.length(t)) / 20, F.lit(1.0))}
    split = docs.withColumn(_HIDDEN + "words", F.split(F.lower(t), r"\s+"))
    return split.withColumns({_HIDDEN + k: stats[k].cast("double") for k in _STATISTICS})


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label",
          max_rows: int = 6_000, hashed_words: int = 1 << 10, factors: int = 4, seed: int = 7) -> PipelineModel | None:
    """Fit the machine on the texts of at most about ``max_rows`` documents that have a label of 0 or 1.

    Rows of ``labels`` are drawn evenly from both kinds, so that a rare one isn't lost, and only their
    documents are looked up; rows with another label or none are left out. The text and its statistics are
    the only inputs. The model also holds how much more often label 1 was drawn than label 0, by
    which scores are put back to the true mix of labels; so they mean the same for a table of any size.
    Where one kind of label is missing, nothing can be learned and the result is None.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("double").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    shares = {k: min(1.0, max_rows / 2 / n) for k, n in counts.items()}
    drawn = F.broadcast(stored(known.sampleBy("label", shares, seed), "quality-labels"))  # about max_rows short rows
    labelled = docs.select(key, F.col(text).alias("text")).join(drawn, key).drop(key)
    rows = stored(features(labelled).drop("text").repartition(4), "quality-sample")
    if rows.select("label").distinct().count() < 2:
        return None
    steps = [HashingTF(inputCol=_HIDDEN + "words", outputCol=_HIDDEN + "hashed", numFeatures=hashed_words, binary=True),
             Normalizer(inputCol=_HIDDEN + "hashed", outputCol=_HIDDEN + "terms"),  # else long texts drown all else
             VectorAssembler(inputCols=[_HIDDEN + k for k in _STATISTICS], outputCol=_HIDDEN + "raw"),
             MinMaxScaler(inputCol=_HIDDEN + "raw", outputCol=_HIDDEN + "scaled"),
             VectorAssembler(inputCols=[_HIDDEN + "scaled", _HIDDEN + "terms"], outputCol=_HIDDEN + "features"),
             FMClassifier(featuresCol=_HIDDEN + "features", labelCol="label", factorSize=factors, maxIter=80,
                          stepSize=0.05, regParam=1e-4, initStd=0.01, seed=seed, solver="adamW",
                          probabilityCol=_HIDDEN + "probability", predictionCol=_HIDDEN + "prediction",
                          rawPredictionCol=_HIDDEN + "margin"),
             SQLTransformer(statement=f"SELECT *, {shares[1.0] / shares[0.0]!r}D AS {_HIDDEN}drawn FROM __THIS__")]
    return Pipeline(stages=steps).fit(rows)


def score(docs: DataFrame, model: PipelineModel | None, text: str = "text", name: str = "score") -> DataFrame:
    """Add the likelihood, from 0 to 1, that each whole text has label 1; null counts as empty.

    Without a model every text scores 0.5. A column already called ``name`` is replaced.
    """
    if model is None:
        return docs.drop(name).withColumn(name, F.lit(0.5))
    scored = model.transform(features(docs, text))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != name]
    drawn = vector_to_array(_HIDDEN + "probability")
    return scored.select(*kept, (drawn[1] / (drawn[1] + drawn[0] * F.col(_HIDDEN + "drawn"))).alias(name))
