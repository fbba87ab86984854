"""Language identification with error-correcting output codes.

Each language is assigned a codeword, and each bit has a binary naive Bayes classifier over hashed character
n-grams. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) picks the codeword nearest to the classifiers'
margins, weighting each bit by its accuracy for that language. This tolerates a few misclassified bits.

N-grams are extracted from the full text, and prediction requires no shuffle.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackroom.llm.batches import map_slices, limit_arrow_batch_size
from stackroom.scratch import Workspace

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 1024
MIN_MARGIN = 0.02

_HAS_LETTER_SQL = r"text RLIKE r'\p{L}'"
_BUCKET_BITS = 16
_MAX_NGRAM_LENGTH = 4
_MAX_EXHAUSTIVE_LANGUAGES = 6
_SMOOTHING = 1e-6
# Margins are averaged over a text's n-grams plus this many neutral ones, so very short texts get low confidence.
_NEUTRAL_NGRAMS = 20
# Knuth's multiplier for hashing 32-bit values.
_HASH_MULTIPLIER = np.uint32(2654435761)
_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """`codewords` and `reliability` have a row per language, and `log_odds` one per bucket. Columns are bits."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    log_odds: np.ndarray

    def margins(self, ngrams: np.ndarray) -> np.ndarray:
        return (
            np.ones(len(ngrams), np.float32)
            @ self.log_odds.take(ngrams, axis=0)
            / (len(ngrams) + _NEUTRAL_NGRAMS)
        )

    def decode(
        self, margins: np.ndarray, least_lead: float = MIN_MARGIN
    ) -> tuple[str, float, bool]:
        """Return the best language, its normalized score, and whether another is within a relative `least_lead`."""
        scores = 1 / (self.reliability * np.exp(-self.codewords * margins)).sum(axis=1)
        best = scores.argmax()
        n_candidates = (scores >= (1 - least_lead) * scores[best]).sum()
        return (
            self.languages[best],
            float(scores[best] / scores.sum()),
            bool(n_candidates > 1),
        )

    def identify(
        self, text: str | None, least_lead: float = MIN_MARGIN
    ) -> tuple[str, float, bool]:
        ngrams = _ngram_buckets(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0, False
        return self.decode(self.margins(ngrams), least_lead)


def train_language_model(
    labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE
) -> LanguageModel:
    """Train on a hash-based sample of at most `per_language` distinct `text` values per `lang`.

    Rows with a null label or no letters are ignored, and duplicate rows count once. If no rows remain, the model
    has no languages and labels every text as undetermined.
    """
    valid_rows = labelled.selectExpr(
        "CAST(lang AS string) AS lang", "CAST(text AS string) AS text"
    )
    valid_rows = valid_rows.filter(
        f"lang IS NOT NULL AND {_HAS_LETTER_SQL}"
    ).withColumn("lot", F.xxhash64("text"))
    with Workspace(labelled.sparkSession) as workspace:
        # Sample one text per hash bucket. Unlike ranking, this never shuffles a whole language into one task.
        buckets = valid_rows.groupBy(
            "lang", F.pmod("lot", F.lit(per_language)).alias("urn")
        )
        sample_keys = workspace.table(buckets.agg(F.min("lot").alias("lot")))
        languages = sorted(
            row.lang
            for row in sample_keys.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        sample = workspace.table(
            valid_rows.join(F.broadcast(sample_keys), ["lang", "lot"], "semi")
            .drop("lot")
            .distinct()
        )
        codewords = design_codewords(len(languages))
        log_odds = _log_odds(_ngram_counts(sample, languages), codewords)
        unweighted = LanguageModel(
            languages, codewords, np.ones(codewords.shape), log_odds
        )
        return replace(
            unweighted, reliability=_estimate_bit_reliability(sample, unweighted)
        )


def predict_language(
    spark: SparkSession,
    model: LanguageModel,
    text: Column | str = "text",
    least_lead: float = MIN_MARGIN,
) -> Column:
    """Return a struct column with the predicted `lang`, a `score` from 0 to 1 and an `ambiguous` flag.

    Null texts and texts with no letters get `und` with score 0. Ties are flagged as ambiguous and resolve to the
    alphabetically first language. Each prediction depends only on that row's text.
    """
    limit_arrow_batch_size(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_model.value.identify(value.as_py(), least_lead)
                for value in texts
            ],
            _PREDICTION_TYPE,
        )

    return identify(text)


def filter_identified(
    documents: DataFrame, model: LanguageModel, least_lead: float = MIN_MARGIN
) -> DataFrame:
    """Drop rows whose language is undetermined or ambiguous, leaving the rest unchanged.

    A model with no languages cannot classify anything, so in that case every text containing a letter is kept.
    """
    if not model.languages:
        return documents.filter(_HAS_LETTER_SQL)
    prediction = predict_language(documents.sparkSession, model, least_lead=least_lead)
    return documents.filter((prediction["score"] > 0) & ~prediction["ambiguous"])


def design_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for few languages, else the best-separated random one."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 1))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        2 * (np.arange(n_languages)[:, None] % 2) - 1.0,
        math.ceil(10 * math.log2(n_languages)),
    )
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


def _ngram_counts(sample: DataFrame, languages: list[str]) -> np.ndarray:
    """Return the document frequency of each n-gram bucket per language."""
    partial_counts = map_slices(
        sample, partial(_count_slice, languages), "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), 2**_BUCKET_BITS))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _count_slice(languages: list[str], sample: pa.RecordBatch) -> pa.RecordBatch:
    cells = [
        (languages.index(row["lang"]) << _BUCKET_BITS) + _ngram_buckets(row["text"])
        for row in sample.to_pylist()
    ]
    return pa.record_batch(
        list(np.unique(np.concatenate(cells), return_counts=True)), ["cell", "count"]
    )


def _log_odds(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute log odds per bucket and bit, weighting each class's languages equally regardless of sample size."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    positive, negative = (
        frequencies.T @ (mask / np.maximum(mask.sum(axis=0), 1))
        for mask in (codewords > 0, codewords < 0)
    )
    return np.log((positive + _SMOOTHING) / (negative + _SMOOTHING)).astype(np.float32)


def _estimate_bit_reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit's accuracy for each language, normalized to sum to 1 per language."""
    correct_bits = map_slices(
        sample, partial(_count_correct_bits, model), "language int, bits array<long>"
    )
    hits = np.ones(model.codewords.shape)
    correct_counts = (
        correct_bits.withColumn("bit", F.explode("bits"))
        .groupBy("language", "bit")
        .count()
    )
    for language, bit, count in correct_counts.collect():
        hits[language, bit] += count
    return hits / hits.sum(axis=1, keepdims=True)


def _count_correct_bits(model: LanguageModel, sample: pa.RecordBatch) -> pa.RecordBatch:
    language_ids = [
        model.languages.index(language) for language in sample["lang"].to_pylist()
    ]
    margins = np.array(
        [model.margins(_ngram_buckets(text)) for text in sample["text"].to_pylist()]
    )
    correct_bits = [
        np.flatnonzero(agreement > 0)
        for agreement in model.codewords[language_ids] * margins
    ]
    return pa.record_batch(
        {
            "language": pa.array(language_ids, pa.int32()),
            "bits": pa.array(correct_bits, pa.list_(pa.int64())),
        }
    )


def _ngram_buckets(text: str | None) -> np.ndarray:
    """Return the hash buckets of a text's n-grams, deduplicated so that repeated lines do not bias the prediction.

    Each run of non-letters is collapsed to a single space.
    """
    codepoints = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), "<u4")
    is_letter = _letter_mask()[codepoints]
    present = np.zeros(2**_BUCKET_BITS, bool)
    if is_letter.any():
        codepoints = np.where(is_letter, codepoints, np.uint32(ord(" ")))[
            is_letter | np.append(True, is_letter[:-1])
        ]
        hashes = np.zeros(len(codepoints) + 1, np.uint32)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + codepoints[offset:]) * _HASH_MULTIPLIER
            present[hashes >> (32 - _BUCKET_BITS)] = True
    return np.flatnonzero(present)


@cache
def _letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))
