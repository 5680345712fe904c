"""Two-stage language identification: predict the family, then the language within it.

A one-vs-rest linear support vector machine (SVM) scores each family. Within the predicted family,
one-vs-one SVMs vote on the language, so each only has to separate two closely related languages.
All classifiers use hashed counts of character n-grams (n = 1 to 4) over the full text.
Each classifier is trained in its own task.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from playtrail.llm.corpus import is_for_training, is_held_out, read_table
from playtrail.llm.rows import draw, with_struct_fields
from playtrail.llm.text import map_texts, text_or_empty
from playtrail.session import get_shuffle_partitions, create_small_dataframe
from playtrail.sources.scratch import materialize

UNDETERMINED = "und"

# Two-letter language codes by family. An unlisted language forms its own family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "tl"),
}

_FEATURE_BITS = 15
_MAX_NGRAM_LENGTH = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)
# Augment each training document with phrases of these word counts to handle short texts.
_PHRASE_WORDS = (2, 4, 12)
_EPOCHS = 6
_PENALTY = 2.0
# Log odds per unit of margin: a text on a classifier's margin gets 98% confidence.
_SCORE_SCALE = 4.0

# A sparse vector of (feature indices, values).
FeatureVector = tuple[np.ndarray, np.ndarray]
# The (positive, negative) languages of a binary classifier.
ClassSplit = tuple[tuple[str, ...], tuple[str, ...]]


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _vectorize(text: str) -> FeatureVector:
    """Return the square roots of hashed character n-gram frequencies, with unit L2 norm."""
    characters = np.frombuffer(f" {text.casefold()} ".encode("utf-32-le"), "<U1")
    code_points = np.where(
        np.strings.isalpha(characters), characters.view(np.uint32), ord(" ")
    )
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    buckets = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_FACTOR
        buckets.append(hashes >> (32 - _FEATURE_BITS))
    features, counts = np.unique(np.concatenate(buckets), return_counts=True)
    return features.view(np.int32), np.sqrt(counts / counts.sum(), dtype=np.float32)


def _build_training_vectors(text: bytes) -> list[FeatureVector]:
    full_text = text.decode(errors="replace")
    words = full_text.split()
    num_phrases = len(_PHRASE_WORDS)
    starts = (len(words) * i // num_phrases for i in range(num_phrases))
    phrases = (
        " ".join(words[start : start + n]) for start, n in zip(starts, _PHRASE_WORDS)
    )
    return [
        _vectorize(example) for example in (full_text, *phrases) if _has_letter(example)
    ]


def _fit_linear_svm(rows: pa.Table) -> pa.Table:
    """Fit the `weights` of one classifier (`machine`) from `vectors` and `sign` labels (+1 or -1).

    Trains a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).
    """
    rows = rows.sort_by([("turn", "ascending"), ("sign", "ascending")])
    examples = [
        (
            label,
            vector["features"].values.to_numpy(),
            vector["values"].values.to_numpy(),
        )
        for label, vectors in zip(rows["sign"].to_pylist(), rows["vectors"])
        for vector in vectors
    ]
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    diagonal = 1 / (2 * _PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(examples)).tolist():
            label, features, values = examples[i]
            gradient = (
                label * float(weights.take(features) @ values) - 1 + diagonal * duals[i]
            )
            if step := max(-gradient / (1 + diagonal), -duals[i]):
                duals[i] += step
                weights[features] += label * step * values
    return pa.table({"machine": rows["machine"][:1], "weights": [weights.tobytes()]})


def _to_weight_matrix(weight_buffers: Iterable[bytes]) -> np.ndarray:
    """Stack the weights of zero or more classifiers into a matrix with one row per feature."""
    return (
        np.frombuffer(b"".join(weight_buffers), np.float32)
        .reshape(-1, 1 << _FEATURE_BITS)
        .T.copy()
    )


@dataclass(frozen=True)
class LanguageFamily:
    """Related languages. `duels` holds their one-vs-one SVM weights in `combinations` order."""

    name: str
    languages: Sequence[str]
    duels: np.ndarray

    def choose(self, features: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the language with the most one-vs-one votes and its margin-based probability.

        Ties are broken by the larger sum of margins, then by language order.
        """
        indices = range(len(self.languages))
        lang_margins = [[] for _ in indices]
        margins = (values @ self.duels.take(features, axis=0)).tolist()
        for (first, second), margin in zip(combinations(indices, 2), margins):
            lang_margins[first].append(margin)
            lang_margins[second].append(-margin)
        best = max(
            indices,
            key=lambda i: (sum(m > 0 for m in lang_margins[i]), sum(lang_margins[i])),
        )
        return self.languages[best], 1 / (
            1 + np.exp(-_SCORE_SCALE * np.array(lang_margins[best])).sum()
        )


@dataclass(frozen=True)
class LanguageModel:
    """Trained language families, each with a one-vs-rest classifier in `family_weights`."""

    families: Sequence[LanguageFamily]
    family_weights: np.ndarray

    def classify(self, text: str) -> tuple[str, float, str | None]:
        """Return the predicted language, a confidence score from 0 to 1, and the family."""
        if not self.families or not _has_letter(text):
            return UNDETERMINED, 0.0, None
        features, values = _vectorize(text)
        margins = values @ self.family_weights.take(features, axis=0)
        family = self.families[margins.argmax()]
        # Halve the scale because the positive and negative class margins are two units apart.
        family_confidence = (
            1 / np.exp(_SCORE_SCALE / 2 * (margins - margins.max())).sum()
        )
        language, confidence = family.choose(features, values)
        return language, float(family_confidence * confidence), family.name


def _sample_by_language(labelled_df: DataFrame, sample_rows: int) -> DataFrame:
    """Sample up to `sample_rows` documents, balanced by language, as `turn`, `lang`, `vectors`."""
    language = col("lang").cast("string")
    valid_df = labelled_df.filter(language.isNotNull())
    counts = (
        valid_df.groupBy(language.alias("lang"))
        .count()
        .limit(sample_rows + 1)
        .collect()
    )
    if len(counts) > sample_rows:
        raise ValueError(
            f"a sample of {sample_rows} rows cannot cover all the languages"
        )
    count_by_lang = create_map(*(lit(value) for row in counts for value in row))
    # Estimate each document's rank in a random ordering of the documents in its language.
    rank = (
        draw("doc_id", text_or_empty())
        * count_by_lang.cast("map<string, bigint>")[language]
    )
    vectors = map_texts(
        lambda texts: map(_build_training_vectors, texts),
        "array<struct<features: array<int>, values: array<float>>>",
    )
    sample_df = (
        valid_df.filter(
            (rank * len(counts) < sample_rows) & text_or_empty().rlike(r"\p{L}")
        )
        .select(rank.alias("turn"), language.alias("lang"), vectors.alias("vectors"))
        .orderBy("turn", "lang")
        .limit(sample_rows)
    )
    return materialize(sample_df, "language-sample")


def _train_classifiers(
    sample_df: DataFrame, class_splits: Sequence[ClassSplit]
) -> dict[ClassSplit, bytes]:
    """Train one binary classifier per class split and return the weights keyed by split."""
    spark = sample_df.sparkSession
    label_rows = [
        (classifier_id, language, label)
        for classifier_id, class_split in enumerate(class_splits)
        for label, languages in zip((1, -1), class_split)
        for language in languages
    ]
    schema = {"machine": "int", "lang": "string", "sign": "int"}
    weights_df = (
        sample_df.join(create_small_dataframe(spark, schema, label_rows), "lang")
        .repartition(get_shuffle_partitions(spark), "machine")
        .groupBy("machine")
        .applyInArrow(_fit_linear_svm, "machine int, weights binary")
    )
    return {
        class_splits[classifier_id]: weights
        for classifier_id, weights in weights_df.collect()
    }


def _group_by_family(
    tags: Iterable[str], families: Mapping[str, Sequence[str]]
) -> dict[str, tuple[str, ...]]:
    """Group language tags by family. Unlisted tags, such as `pt-BR`, use their primary subtag."""
    family_by_lang = {
        language: name for name, members in families.items() for language in members
    }
    tags_by_family = defaultdict(tuple)
    for tag in tags:
        language = tag if tag in family_by_lang else re.split("[-_]", tag.lower())[0]
        tags_by_family[family_by_lang.get(language, language)] += (tag,)
    return tags_by_family


def fit_language_model(
    labelled_df: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    sample_rows: int = 2400,
) -> LanguageModel:
    """Train a language identifier on the `text` and `lang` of at most `sample_rows` documents.

    The sample is deterministic and roughly balanced across languages; allow a few hundred
    documents per language. Rows with a null `lang` or no letters are ignored. One-vs-one
    classifiers are only trained within a family, so a language missing from `families` adds
    just one classifier.
    """
    sample_df = _sample_by_language(labelled_df, sample_rows)
    languages = sorted(
        language for (language,) in sample_df.select("lang").distinct().collect()
    )
    tags_by_family = _group_by_family(languages, families)

    one_vs_rest = [
        (tags, tuple(sorted({*languages} - {*tags})))
        for tags in tags_by_family.values()
    ]
    one_vs_one = {
        name: list(combinations(zip(tags), 2)) for name, tags in tags_by_family.items()
    }
    get_weights = _train_classifiers(
        sample_df, sum(one_vs_one.values(), one_vs_rest)
    ).get
    trained_families = [
        LanguageFamily(
            name, list(tags), _to_weight_matrix(map(get_weights, one_vs_one[name]))
        )
        for name, tags in tags_by_family.items()
    ]
    return LanguageModel(
        trained_families, _to_weight_matrix(map(get_weights, one_vs_rest))
    )


def _predict_language(model: LanguageModel) -> Column:
    return map_texts(
        lambda texts: (model.classify(text.decode(errors="replace")) for text in texts),
        "lang_pred string, score double, family string",
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `family`, predicted from the text alone.

    Text with no letters is labelled `und` with a score of 0, as is all text if the model had no
    training data.
    """
    return with_struct_fields(docs_df, _predict_language(model))


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose text contains a letter and scores at least `min_score`.

    If the model had no training data, all rows whose text contains a letter are kept.
    """
    if not model.families:
        return docs_df.filter(text_or_empty().rlike(r"\p{L}"))
    prediction = _predict_language(model)
    return docs_df.filter(
        prediction["family"].isNotNull() & (prediction["score"] >= min_score)
    )


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on the training split only."""
    docs_df = read_table(spark, data_dir)
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.filter(is_for_training()))
    )
    held_out = is_held_out().alias("held_out")
    return predictions_df.select("doc_id", held_out, "lang_pred", "score", "family")
