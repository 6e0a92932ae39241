"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams. An
SVM for two closely related languages can use all its weights to distinguish just that pair.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    explode,
    lower,
    split,
    xxhash64,
)

from riskloom.llm.arrays import Ragged, struct_of, text_slices
from riskloom.llm.columns import with_fields
from riskloom.llm.labels import class_sizes, sample_per_class
from riskloom.llm.words import code_points
from riskloom.llm.workers import apply_text_udf, ship_library
from riskloom.sources.storage import materialize_as_parquet
from riskloom.sources.tables import create_local_table

UNDETERMINED = "und"

# ISO 639-1 codes by language family or branch. A language that isn't listed is its own family.
FAMILIES = {
    "austronesian": "id jv ms su tl",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
}

_FEATURE_BITS = 13
_N_FEATURES = 1 << _FEATURE_BITS
_LONGEST_GRAM = 3
_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

_TEXTS_AT_ONCE = 64
_CHARACTERS_AT_ONCE = 1 << 18

# At 32 kB of weights per SVM, this limits the broadcast model to 128 MB.
MAX_MACHINES = 4096


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per class pair, in ``combinations`` order. A positive margin favours the first."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the class with the most votes and its lowest pairwise probability.

        Ties are broken by that probability, then by class order.
        """
        # Under the squared hinge loss, this is a consistent estimate of the class probability.
        probs = (np.clip(features @ self.weights.T, -1, 1) + 1) / 2
        first, second = np.triu_indices(len(self.classes), 1)
        pairwise_probs = np.ones((len(features), len(self.classes), len(self.classes)))
        pairwise_probs[:, first, second], pairwise_probs[:, second, first] = (
            probs,
            1 - probs,
        )
        min_probs = pairwise_probs.min(axis=2)
        predictions = ((pairwise_probs > 0.5).sum(axis=2) + min_probs / 2).argmax(
            axis=1
        )
        return predictions, min_probs[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A family classifier, one language classifier per family, and the letters seen in training."""

    families: OneVsOneClassifier
    languages: tuple[OneVsOneClassifier, ...]
    letters: str

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``family``, ``lang_pred`` and ``score`` (0 to 1), based only on the full ``text``.

        The score is the product of the family probability, the language probability and the
        fraction of the text's letters seen in training. A text in an unseen script therefore gets a
        known language but a score near 0.

        A text that is null or has no letters gets 'und' and a score of 0, as do all texts if the
        model is empty. Rows are classified independently, and columns with these names are replaced.
        """
        return_type = "struct<family string, lang_pred string, score double>"
        return with_fields(
            docs, apply_text_udf(docs.sparkSession, _identify, self, return_type)
        )


def fit_language_identifier(
    docs: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    max_examples: int = 1000,
    cost: float = 10.0,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, using at most ``max_examples`` full texts per language.

    The SVMs are trained in parallel, one per task; ``cost`` is their misclassification penalty.
    Rows with no language or no letters are ignored, and duplicates count once.
    """
    spark = docs.sparkSession
    ship_library(spark)
    examples = docs.select(col("lang").cast("string").alias("label"), "text").where(
        (col("label") != UNDETERMINED) & col("text").rlike(r"\p{L}")
    )
    sizes = class_sizes(examples.select("label", xxhash64("text")).distinct())
    family_members = _group_by_family(list(sizes), families)
    # Each classifier has a list of classes, and each class is a list of languages.
    class_lists = [
        list(family_members.values()),
        *[[[code] for code in codes] for codes in family_members.values()],
    ]
    class_pairs = [pair for classes in class_lists for pair in combinations(classes, 2)]
    if len(class_pairs) > MAX_MACHINES:
        raise ValueError(
            f"{len(class_pairs)} pairs are too many: group the languages into families"
        )

    # Split each class's quota among its languages, so no SVM sees over ``2 * max_examples`` texts.
    assignments = [
        (language, svm_id, sign, max(1, max_examples // len(class_languages)))
        for svm_id, pair in enumerate(class_pairs)
        for class_languages, sign in zip(pair, (1, -1))
        for language in class_languages
    ]
    assignments = broadcast(
        create_local_table(
            spark, assignments, "label string, machine int, sign int, room int"
        )
    )

    def train(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weights = _train_pairwise_svm(batches, cost)
        yield pa.record_batch(
            {"machine": pa.array([key[0]]), "weights": [weights.tobytes()]}
        )

    sample = materialize_as_parquet(sample_per_class(examples, sizes, max_examples))
    trained_svms = (
        sample.join(assignments, "label")
        .where("rank <= room")
        .groupBy("machine")
        .applyInArrow(train, "machine int, weights binary")
    )
    weights = np.frombuffer(
        b"".join(row.weights for row in sorted(trained_svms.collect())), np.float32
    )
    end_offsets = np.cumsum(
        [len(classes) * (len(classes) - 1) // 2 for classes in class_lists]
    )
    class_names = map(tuple, [family_members, *family_members.values()])
    family_classifier, *language_classifiers = map(
        OneVsOneClassifier,
        class_names,
        np.split(weights.reshape(-1, _N_FEATURES), end_offsets[:-1]),
    )
    return LanguageIdentifier(
        family_classifier, tuple(language_classifiers), _collect_letters(sample)
    )


def ngram_features(texts: pa.StringArray) -> Iterator[np.ndarray]:
    """Yield batches of unit vectors holding each text's square-rooted hashed 1- to 3-gram counts."""
    for batch_start in range(0, len(texts), _TEXTS_AT_ONCE):
        lowered = pc.utf8_lower(texts[batch_start : batch_start + _TEXTS_AT_ONCE])
        padding = " " * (_LONGEST_GRAM - 1)
        raw = Ragged.from_arrow(
            pc.binary_join_element_wise(padding, lowered, padding, "")
        )
        letters = np.frombuffer(raw.values.tobytes().translate(_LETTERS_ONLY), np.uint8)
        characters = code_points(Ragged(letters, raw.offsets))
        counts = np.zeros(len(characters) * _N_FEATURES, np.int64)
        for start in range(0, len(characters.values), _CHARACTERS_AT_ONCE):
            counts += np.bincount(
                _ngram_flat_indices(characters, start), minlength=len(counts)
            )
        counts = counts.reshape(-1, _N_FEATURES).astype(np.float32)
        counts[:, 0] = 0  # N-grams containing only spaces hash to 0.
        yield np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_svm(features: np.ndarray, signs: np.ndarray, cost: float) -> np.ndarray:
    """Return the weights that minimize ``|w|^2 / 2 + cost * sum(max(0, 1 - y * dot(w, x))^2)``.

    Uses dual coordinate descent (Hsieh et al. 2008). Each pass updates only the examples that
    violate the optimality conditions.
    """
    weights = np.zeros(features.shape[1], features.dtype)
    duals = np.zeros(len(signs))
    regularization = 1 / (2 * cost)
    hessian_diag = np.einsum("ij,ij->i", features, features) + regularization
    rng = np.random.default_rng(0)
    while True:
        gradients = signs * (features @ weights) - 1 + regularization * duals
        active_indices = np.flatnonzero(
            (gradients < -0.01) | ((gradients > 0.01) & (duals > 0))
        )
        if not len(active_indices):
            return weights
        for i in rng.permutation(active_indices):
            gradient = (
                signs[i] * (features[i] @ weights) - 1 + regularization * duals[i]
            )
            step = max(-gradient / hessian_diag[i], -duals[i])
            duals[i] += step
            weights += float(step * signs[i]) * features[i]


def _group_by_family(
    languages: list[str], families: Mapping[str, str]
) -> dict[str, list[str]]:
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    family_members = defaultdict(list)
    for language in languages:
        code = language.lower().replace("_", "-").partition("-")[0]
        family_members[family_by_code.get(code, code)].append(language)
    return dict(sorted(family_members.items()))


def _collect_letters(sample: DataFrame) -> str:
    characters = explode(array_distinct(split(lower("text"), ""))).alias("character")
    distinct_characters = (
        sample.select(characters).agg(collect_set("character")).first()[0]
    )
    return "".join(sorted(filter(str.isalpha, distinct_characters)))


def _known_letter_ratios(known_letters: str, texts: pa.StringArray) -> np.ndarray:
    lowered = pc.utf8_lower(texts)
    n_unknown = pc.count_substring_regex(lowered, rf"[^\PL{known_letters}]").to_numpy()
    ratios = np.ones(len(texts))
    unknown_rows = np.flatnonzero(n_unknown)
    ratios[unknown_rows] -= n_unknown[unknown_rows] / pc.count_substring_regex(
        lowered.take(unknown_rows), r"\pL"
    )
    return ratios


def _ngram_flat_indices(characters: Ragged, start: int) -> np.ndarray:
    """Return the flat (row, feature) index of each n-gram that begins in the chunk at ``start``."""
    chunk = (
        characters.values[start : start + _CHARACTERS_AT_ONCE + _LONGEST_GRAM - 1] - 32
    )
    n = max(len(chunk) - _LONGEST_GRAM + 1, 0)
    row_lengths = np.diff(np.clip(characters.offsets, start, start + n))
    row_offsets = np.repeat(
        np.arange(len(characters), dtype=np.uint32) << _FEATURE_BITS, row_lengths
    )
    flat_indices, hashes = [], np.zeros(n, np.uint32)
    for offset in range(_LONGEST_GRAM):
        hashes = (
            hashes + chunk[offset : offset + n] * np.uint32(2 * offset + 1)
        ) * _MULTIPLIER
        hashes ^= hashes >> 15
        flat_indices.append(
            row_offsets | (hashes * _MULTIPLIER) >> (32 - _FEATURE_BITS)
        )
    return np.concatenate(flat_indices)


def _train_pairwise_svm(batches: Iterator[pa.RecordBatch], cost: float) -> np.ndarray:
    keys, rows = [], []
    for batch in batches:
        keys += zip(*(batch[name].to_pylist() for name in ("sign", "label", "rank")))
        for texts in text_slices(batch["text"]):
            rows += [row for features in ngram_features(texts) for row in features]
    # Sort the examples so that the weights don't depend on shuffle order.
    order = sorted(range(len(keys)), key=keys.__getitem__)
    return fit_svm(
        np.stack([rows[i] for i in order]), np.array([keys[i][0] for i in order]), cost
    )


def _identify(model: LanguageIdentifier, texts: pa.StringArray) -> pa.StructArray:
    families, languages = np.full((2, len(texts)), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    pending_rows = (
        np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if model.languages
        else []
    )
    for features in ngram_features(texts.take(pa.array(pending_rows, pa.int64()))):
        batch_rows, pending_rows = np.split(pending_rows, [len(features)])
        family_ids, family_probs = model.families.decide(features)
        for family_id in np.unique(family_ids):
            in_family = family_ids == family_id
            classifier = model.languages[family_id]
            language_ids, language_probs = classifier.decide(features[in_family])
            families[batch_rows[in_family]] = model.families.classes[family_id]
            languages[batch_rows[in_family]] = np.array(classifier.classes, object)[
                language_ids
            ]
            scores[batch_rows[in_family]] = family_probs[in_family] * language_probs
    scores = (scores * _known_letter_ratios(model.letters, texts)).round(4)
    return struct_of(
        family=pa.array(families), lang_pred=pa.array(languages), score=scores
    )
