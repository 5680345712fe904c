"""PII detection and redaction using gradient-boosted trees over candidate spans.

Candidate generation favors recall. The trees score each span's format and context, Platt scaling
converts the margin to a probability, and a threshold per PII kind selects the spans. The trees are
compiled to SQL, so a corpus is processed in one pass of built-in expressions without a shuffle.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    exists,
    exp,
    explode,
    expr,
    floor,
    format_string,
    get,
    lead,
    lit,
    sha2,
    size,
    sort_array,
    substr,
    transform,
    when,
    zip_with,
)

from playtrail.functions.evaluation import evaluate_once
from playtrail.llm.corpus import read_table
from playtrail.llm.pii_candidates import (
    BASE_KINDS,
    KINDS,
    slice_chunked_text,
    features,
    chunk_text,
    generate_candidate_spans,
)
from playtrail.llm.pii_examples import generate_synthetic_examples
from playtrail.llm.rows import draw, once, pack_rows, record, unpack_rows
from playtrail.llm.text import text_or_empty
from playtrail.llm.trees import Tree, read_tree, tree_to_sql
from playtrail.sources.scratch import materialize

_CALIBRATION_FRACTION = 0.3


@dataclass(frozen=True)
class PiiDetector:
    """A fitted model: weighted trees, Platt scaling coefficients and probability thresholds.

    For a kind without a threshold, only base spans are selected.
    """

    trees: list[tuple[float, Tree]]
    slope: float
    intercept: float
    thresholds: dict[str, float]


def _predict_margins(trees: list[tuple[float, Tree]], feature_arrays: str) -> Column:
    """Compute the ensemble margin for each feature array in the SQL expression `feature_arrays`.

    Outside a lambda, Spark would try to compile all trees into one method, too long for the JVM.
    """
    terms = (f"{weight!r}D * {tree_to_sql(tree, 'each')}" for weight, tree in trees)
    return expr(f"transform({feature_arrays}, each -> {' + '.join(['0D', *terms])})")


def _calibrated_probability(margin: Column, slope: float, intercept: float) -> Column:
    return 1 / (1 + exp(-(slope * margin + intercept)))


def _kind_name(span: Column) -> Column:
    return lit(list(KINDS))[span["kind"]]


def _sample_labelled_spans(annotated: DataFrame, sample_rows: int) -> DataFrame:
    """Sample texts and return each candidate's `kind`, `features`, `label` and calibration flag."""
    texts = annotated.select(text_or_empty().alias("text"), "spans")
    sample = materialize(
        texts.orderBy(draw("text"), "spans").limit(sample_rows), "annotated"
    )
    span = col("span")

    def is_match(annotation: Column) -> Column:
        same_offsets = (annotation["start"] == span["start"]) & (
            annotation["end"] == span["end"]
        )
        return same_offsets & (annotation["kind"] == _kind_name(span))

    labelled = sample.withColumn(
        "span", explode(generate_candidate_spans(col("text")))
    ).select(
        _kind_name(span).alias("kind"),
        array(*features(span)).alias("features"),
        coalesce(exists("spans", is_match).cast("double"), lit(0.0)).alias("label"),
        (draw("text", lit("calibration")) < _CALIBRATION_FRACTION).alias("calibrates"),
    )
    return materialize(labelled, "labelled-spans")


def _select_thresholds(scored: DataFrame, precision: float) -> dict[str, float]:
    """Return each kind's lowest probability threshold, at least 0.5, that achieves `precision`."""
    bucket = (floor(col("probability") * 100) / 100).alias("level")
    buckets = scored.filter(col("probability") >= 0.5).groupBy("kind", bucket)
    buckets = buckets.agg(F.sum("label").alias("true"), count("*").alias("all"))
    window = Window.partitionBy("kind").orderBy(desc("level"))
    meets_precision = F.sum("true").over(window) >= precision * F.sum("all").over(
        window
    )
    # Empty buckets do not affect precision, so lower the threshold to just above the next bucket.
    threshold = coalesce(lead("level").over(window) + 0.01, lit(0.5))
    eligible = buckets.select(
        "kind", when(meets_precision, threshold).alias("floor")
    ).dropna()
    return dict(eligible.groupBy("kind").min("floor").collect())


def fit_detector(
    annotated: DataFrame,
    sample_rows: int = 20_000,
    n_trees: int = 16,
    depth: int = 6,
    precision: float = 0.98,
) -> PiiDetector:
    """Fit a detector on at most `sample_rows` rows of `text` and `spans` (`kind`, `start`, `end`).

    A candidate is positive if it exactly matches an annotated span. 30% of the texts are held out
    to calibrate the probabilities and select thresholds that achieve `precision`. Unless both
    splits contain positive and negative examples, the detector selects base spans only.
    """
    spans = _sample_labelled_spans(annotated, sample_rows)
    if spans.select("calibrates", "label").distinct().count() < 4:
        return PiiDetector([], 0.0, 0.0, {})
    training = spans.filter(~col("calibrates")).withColumn(
        "features", array_to_vector("features")
    )
    gbt_model = GBTClassifier(
        maxIter=n_trees,
        maxDepth=depth,
        stepSize=0.4,
        minInstancesPerNode=5,
        minInfoGain=1e-4,
        seed=0,
    ).fit(training)
    weighted_trees = list(zip(gbt_model.treeWeights, map(read_tree, gbt_model.trees)))

    margin = _predict_margins(weighted_trees, "array(features)")[0].alias("margin")
    holdout = materialize(
        spans.filter("calibrates").select("kind", "label", margin), "margins"
    )
    platt = LogisticRegression(regParam=1e-3, maxIter=20)
    platt = platt.fit(holdout.withColumn("features", array_to_vector(array("margin"))))
    platt_params = float(platt.coefficients[0]), platt.intercept
    scored = holdout.withColumn(
        "probability", _calibrated_probability(col("margin"), *platt_params)
    )
    return PiiDetector(
        weighted_trees, *platt_params, _select_thresholds(scored, precision)
    )


def _deduplicate_spans(spans: Column) -> Column:
    """Deduplicate sorted spans, keeping the last. A base span sorts after its duplicates."""

    def span_key(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    return F.filter(
        spans, lambda span, i: span_key(span) != span_key(get(spans, i + 1))
    )


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add `spans`: all base spans, plus any other candidates that meet their kind's threshold.

    Each span has a `kind`, a code point range [`start`, `end`), a `probability` and a `base` flag.
    Spans are sorted by start, then by kind in `KINDS` order, then by end. They are deduplicated but
    may overlap. A null or empty text has no spans.
    """
    thresholds = lit([detector.thresholds.get(kind, math.inf) for kind in KINDS])

    def apply_threshold(span: Column, margin: Column) -> Column:
        probability = _calibrated_probability(
            margin, detector.slope, detector.intercept
        )
        fields = {name: span[name] for name in ("start", "end", "base")}
        return when(
            span["base"] | (probability >= thresholds[span["kind"]]),
            record(kind=_kind_name(span), **fields, probability=probability),
        )

    feature_arrays = transform("proposed", lambda span: array(*features(span)))
    spans = array_compact(
        zip_with(
            "proposed", _predict_margins(detector.trees, "described"), apply_threshold
        )
    )
    rows = pack_rows(
        docs, proposed=once(generate_candidate_spans(text_or_empty()))
    ).withColumn("described", feature_arrays)
    return unpack_rows(rows, spans=evaluate_once(spans, _deduplicate_spans))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `[kind]`, merging overlapping spans. Null text remains null.

    The spans must be sorted by `start`. The cost is one pass over the text plus sorting the spans.
    """

    def redact(inputs: Column) -> Column:
        chunks, ends = inputs["pieces"], inputs["ends"]

        def render_segment(span: Column, i: Column) -> Column:
            # All i earlier spans have ended if and only if the i-th smallest end has been reached.
            gap = slice_chunked_text(chunks, ends[i], span["start"])
            return when(
                ends[i] <= span["start"], format_string("%s[%s]", gap, span["kind"])
            )

        redacted = array_join(transform(spans, render_segment), "")
        return concat(redacted, substr(text, array_max(ends) + 1))

    ends = array_prepend(sort_array(spans["end"]), 0)
    return evaluate_once(record(pieces=chunk_text(text), ends=ends), redact)


def _listed(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with per-kind counts and a digest of its base spans."""
    detector = fit_detector(generate_synthetic_examples(spark))
    detections = detect_pii(read_table(spark, data_dir), detector)
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return detections.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(_listed(base_spans), 256).alias("base_sha256"),
        _listed(col("spans")).alias("spans"),
    )
