"""Suggesting a support request's type from its free-text note.

A Spark ML pipeline: the note is put into composed Unicode form, lower-cased
and trimmed (so notes differing only in case, surrounding space or accent
encoding are the same text), split into words and word pairs, hashed into a
fixed-width term vector, weighted by inverse document frequency and fed to a
multinomial naive Bayes model. Training is one distributed pass over the
labelled notes; the model is a small matrix of per-type term weights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.functions.text import collapse_spaces, nfc

TEXT = "note_text"
_FEATURE_BITS = 18


def note_text(note: F.Column) -> F.Column:
    """The note in the form the model reads: composed, lower-cased, trimmed."""
    return F.lower(collapse_spaces(nfc(note)))


def labelled_notes(requests: DataFrame, support_requests: DataFrame) -> DataFrame:
    """Support requests with a type and a non-empty note: ``request_id, note_text, support_type_id``."""
    typed = support_requests.filter(F.col("support_type_id").isNotNull()).select(
        "request_id", "support_type_id"
    )
    return (
        requests.select("request_id", note_text(F.col("note")).alias(TEXT))
        .filter(F.col(TEXT).isNotNull() & (F.col(TEXT) != ""))
        .join(typed, "request_id")
    )


def type_suggester() -> Pipeline:
    tokens = RegexTokenizer(
        inputCol=TEXT, outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=False
    )
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    terms = SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__")
    hashed = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=1 << _FEATURE_BITS)
    weighted = IDF(inputCol="_tf", outputCol="_features", minDocFreq=2)
    label = StringIndexer(inputCol="_type", outputCol="_label", stringOrderType="alphabetAsc")
    model = NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=0.5)
    return Pipeline(stages=[tokens, pairs, terms, hashed, weighted, label, model])


def train_type_suggester(labelled: DataFrame) -> PipelineModel:
    """Fit the suggester on ``note_text`` and ``support_type_id``."""
    data = labelled.withColumn("_type", F.col("support_type_id").cast("string"))
    return type_suggester().fit(data)


def suggest_types(model: PipelineModel, notes: DataFrame) -> DataFrame:
    """``request_id, predicted_type`` for rows carrying ``note_text``."""
    labels = model.stages[5].labels
    lookup = F.array(*[F.lit(int(v)) for v in labels])
    scored = model.transform(notes.withColumn("_type", F.lit(labels[0])))
    return scored.select(
        "request_id",
        F.element_at(lookup, F.col("prediction").cast("int") + 1).cast("long").alias(
            "predicted_type"
        ),
    )
