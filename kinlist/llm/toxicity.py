"""Toxicity filtering with a text-only CNN classifier and per-language thresholds.

The classifier is trained on a bounded sample of labelled rows. Every text is scored in full, and
the thresholds are calibrated on all labelled rows outside the holdout set.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlist.llm.batches import WorkerSingleton, sanitized_text, map_texts
from kinlist.llm.columns import unique_column_name
from kinlist.llm.scratch import discard, store
from kinlist.llm.text_cnn import TextCnn
from kinlist.operators.numbering import top_n_per_group
from kinlist.runtime import materialize_lookup

# Training sample limits. Toxic rows may use up to 25% of each, and non-toxic rows the other 75%.
SAMPLE_ROWS = 16_000
SAMPLE_BYTES = 32 * 2**20
DEFAULT_THRESHOLD = 0.5
# A language uses the default threshold unless it has at least this many labelled rows per class.
MIN_CALIBRATION_ROWS = 20

_SAMPLE_SHARES = {False: 0.75, True: 0.25}
_THRESHOLD_STEPS = 100


def is_held_out() -> Column:
    """Return whether a row is in the holdout set, the 20% of ids never used for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> TextCnn:
    """Train on up to ``sample_rows`` distinct, untruncated texts within ``sample_bytes`` in total.

    ``labels`` has columns ``doc_id`` and ``toxic``. Holdout rows and rows with a null id or label
    are ignored. Conflicting labels resolve to toxic. If there are no labels, all scores are 0.
    """
    train_labels = store(_training_labels(labels))
    sample_key = F.xxhash64("doc_id")
    clean, toxic = (
        train_labels.where(F.col("toxic") == label)
        .orderBy(sample_key)
        .limit(int(fraction * sample_rows))
        for label, fraction in _SAMPLE_SHARES.items()
    )
    texts = docs.select("doc_id", sanitized_text()).join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    deduped = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    candidates = store(
        deduped.selectExpr("*", "xxhash64(text) AS draw", "octet_length(text) AS size")
    )
    sample = candidates.where(_byte_budget_filter(candidates, sample_bytes)).toArrow()
    positive_rate = train_labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    discard(train_labels, candidates)
    is_toxic = sample["toxic"].to_numpy().astype(bool)
    order = sample["draw"].to_numpy().argsort()
    return TextCnn().fit(sample["text"], is_toxic, positive_rate, order)


def score_toxicity(docs: DataFrame, classifier: TextCnn) -> DataFrame:
    """Add a ``score`` from 0 to 1 to every row, without a shuffle.

    The score depends only on the full, untruncated text, so duplicate texts get equal scores up to
    rounding. A null text is scored as an empty string, which has no words to raise its score.
    """
    model = WorkerSingleton(docs.sparkSession, lambda: classifier)
    score = map_texts(lambda texts: pa.array(model.get().score(texts)), "double")
    return docs.withColumn("score", score)


def flag_toxic(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang``, and set ``flagged`` if the score reaches it.

    Null languages and languages with too few labelled rows fall back to the default threshold.
    """
    scored = store(scored)
    alias = unique_column_name(scored, "language")
    thresholds = materialize_lookup(calibrate_thresholds(scored, labels)).select(
        F.struct("*").alias(alias)
    )
    return (
        scored.join(thresholds, F.col("lang") == F.col(alias)["lang"], "left")
        .withColumn(
            "threshold", F.coalesce(F.col(alias)["threshold"], F.lit(DEFAULT_THRESHOLD))
        )
        .withColumn("flagged", F.col("score") >= F.col("threshold"))
        .drop(alias)
    )


def drop_toxic(docs: DataFrame, classifier: TextCnn, labels: DataFrame) -> DataFrame:
    """Drop the rows flagged by ``flag_toxic`` and return the rest unchanged."""
    wrapped = docs.select("doc_id", "lang", "text", F.struct("*").alias("row"))
    flagged = flag_toxic(score_toxicity(wrapped, classifier).drop("text"), labels)
    return flagged.where("NOT flagged").select("row.*")


def calibrate_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (lang, threshold) rows that maximise F1, breaking ties by proximity to the default.

    Scores are pre-aggregated into a histogram per language before thresholds are evaluated.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = (
        scored.select("doc_id", "lang", score_bin)
        .join(_training_labels(labels), "doc_id")
        .groupBy("lang", "step", "toxic")
        .count()
    )

    def count_if(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("count")).otherwise(0))

    f1 = F.try_divide(
        2 * count_if("toxic AND step >= cut"),
        count_if("toxic") + count_if("step >= cut"),
    )
    metrics = (
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            f1.alias("f1"),
            F.least(count_if("toxic"), count_if("NOT toxic")).alias("n_rarer"),
        )
        .where(F.col("n_rarer") >= MIN_CALIBRATION_ROWS)
        .withColumn("threshold", F.col("cut") / _THRESHOLD_STEPS)
    )
    order_by = [
        F.desc("f1"),
        F.abs(F.col("threshold") - DEFAULT_THRESHOLD),
        "threshold",
    ]
    return top_n_per_group(metrics, ["lang"], order_by, 1, "rank").select(
        "lang", "threshold"
    )


def _training_labels(labels: DataFrame) -> DataFrame:
    valid = labels.where(
        F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~is_held_out()
    )
    return valid.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )


def _byte_budget_filter(candidates: DataFrame, sample_bytes: int) -> Column:
    """Build a predicate that selects texts in hash order up to each class's byte budget."""
    sizes = candidates.drop("text").toPandas().sort_values("draw")
    predicate = F.lit(False)
    for label, fraction in _SAMPLE_SHARES.items():
        budget = fraction * sample_bytes
        eligible = sizes[(sizes["toxic"] == label) & (sizes["size"] <= budget)]
        if sample_keys := eligible["draw"][
            eligible["size"].cumsum() <= budget
        ].tolist():
            within_cutoff = F.col("draw") <= sample_keys[-1]
            predicate |= (
                (F.col("toxic") == label) & (F.col("size") <= budget) & within_cutoff
            )
    return predicate
