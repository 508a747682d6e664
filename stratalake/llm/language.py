"""Language identification that combines a text with its declared language and its host.

The posterior is the product of three terms: the likelihood of the text's byte trigrams; the
probability of the declared language, given how often declarations match the text; and a host prior.
The prior is the host's language distribution, smoothed hierarchically: host toward domain, domain
toward top-level suffix, and suffix toward the corpus. The likelihood dominates for long texts,
while the declared language and the prior dominate for short ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stratalake.llm.arrays import to_list_array, from_list_array, sum_lists
from stratalake.llm.corpus import unique_column_name, skew_join, store
from stratalake.llm.tasks import (
    map_batches,
    map_texts,
    split_text_batches,
    with_computed_column,
)
from stratalake.llm.texts import TextBatch
from stratalake.sources.inputs import read_input

UNDETERMINED = "und"
MAX_LANGUAGES = 256
TRIGRAM_BITS = 16
# Each byte appears in three trigrams, so scale the log-likelihood to avoid triple counting.
TEXT_WEIGHT = 1 / 3
# Fraction of a text assumed to be language-neutral, such as names, quotations or code.
FOREIGN_SHARE = 0.05
# Pseudo-count, in documents, that a host, domain or suffix gives to its parent's prior.
PRIOR_STRENGTH = 5.0

# Lowercases ASCII letters, preserves non-ASCII bytes and maps every other byte to a space.
CASE_FOLD_TABLE = bytes(
    value if value > 127 or chr(value).isalpha() else 32 for value in range(256)
).lower()


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed byte trigrams. The last language, ``und``, is uniform."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, label: Column) -> TextModel:
        """Fit the model on the trigram counts of each ``text`` whose ``label`` is a language tag."""
        labelled = docs.select(
            parse_language_tag(label).alias("label"), "text"
        ).dropna()
        label_rows = (
            labelled.select("label").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        languages = sorted(row.label for row in label_rows)
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")

        def count_trigrams(batches):
            counts = np.zeros(len(languages) << TRIGRAM_BITS, np.int64)
            for batch in split_text_batches(batches):
                trigrams, offsets = _hash_trigrams(batch["text"])
                row_starts = (
                    np.searchsorted(languages, batch["label"].to_pylist())
                    << TRIGRAM_BITS
                )
                np.add.at(counts, np.repeat(row_starts, np.diff(offsets)) + trigrams, 1)
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        cells = (
            map_batches(labelled, count_trigrams, "cell long, n long")
            .groupBy("cell")
            .sum("n")
            .toArrow()
        )
        counts = np.zeros((len(languages) + 1, 1 << TRIGRAM_BITS))
        counts.flat[cells[0].to_numpy()] = cells[1].to_numpy()
        counts[-1], counts[:, 0] = 1, 0
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        log_probs = np.log(
            (1 - FOREIGN_SHARE) * frequencies + FOREIGN_SHARE / counts.shape[1]
        )
        log_probs[:, 0] = 0
        return cls([*languages, UNDETERMINED], log_probs.astype(np.float32))

    def log_likelihoods(self, column: pa.Array) -> np.ndarray:
        """Return a (texts, languages) log-likelihood matrix. Texts without letters get zeros."""
        trigrams, offsets = _hash_trigrams(column)
        sums = [
            sum_lists(log_probs.take(trigrams), offsets)
            for log_probs in self.log_probabilities
        ]
        return TEXT_WEIGHT * np.column_stack(sums).astype(float)


def _hash_trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each byte (0 for non-letters), and text offsets."""
    texts = TextBatch.of(column)
    middle = texts.translated(CASE_FOLD_TABLE)
    left = np.roll(middle, 1)
    right = np.roll(middle, -1)
    non_empty = np.diff(texts.bounds) > 0
    left[texts.bounds[:-1][non_empty]] = right[texts.bounds[1:][non_empty] - 1] = 32
    codes = left.astype(np.uint32) << 16 | middle.astype(np.uint32) << 8 | right
    hashes = np.maximum(codes * np.uint32(0x9E3779B1) >> (32 - TRIGRAM_BITS), 1)
    return (hashes * (middle != 32)).astype(np.int64), texts.bounds


def parse_language_tag(tag: Column) -> Column:
    """Extract the lowercase language code from a tag like ``en-GB``; null if invalid or ``und``."""
    language = F.regexp_extract(F.lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    return F.when(~language.isin("", UNDETERMINED), language)


def identify_language(
    docs: DataFrame,
    model: TextModel,
    declared: Column,
    host: Column,
    name: str = "language",
    min_confidence: float = 0.5,
) -> DataFrame:
    """Add a struct column ``name`` with the language ``code``, ``confidence`` and ``accepted``.

    An existing column of that name is replaced. A null or unknown ``declared`` language is ignored,
    and rows without a ``host`` are treated as one host. Texts that are null, have no letters or
    match no known language are ``und`` and never accepted. Long texts are not truncated, duplicate
    rows are each counted, and ties go to the language that sorts first.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    n_languages = len(model.languages)
    declared_index = F.array_position(
        F.lit(model.languages), parse_language_tag(declared)
    )
    declared_index = F.coalesce(declared_index, F.lit(0)) - 1
    host = F.coalesce(F.lower(host), F.lit(""))

    def score_batch(batch):
        log_likelihoods = broadcast_model.value.log_likelihoods(batch["text"])
        columns = {"host": batch["host"], "claim": batch["claim"]}
        probs = _softmax(log_likelihoods) * log_likelihoods.any(axis=1, keepdims=True)
        offsets = np.arange(len(batch) + 1) * n_languages
        return pa.record_batch(
            {**columns, "shares": to_list_array(probs.ravel(), offsets)}
        )

    features = docs.select("text", host.alias("host"), declared_index.alias("claim"))
    scored = map_texts(
        features, score_batch, "host string, claim long, shares array<double>"
    )
    host_stats = store(
        scored.groupBy("host").agg(
            _sum_elementwise("shares", n_languages),
            F.sum(F.get("shares", F.col("claim").cast("int"))).alias("agreeing"),
            F.count_if((F.col("claim") >= 0) & (F.array_max("shares") > 0)).alias(
                "declaring"
            ),
        )
    )
    expected_matches, n_declared = host_stats.agg(
        F.sum("agreeing"), F.sum("declaring")
    ).first()
    reliability = ((expected_matches or 0) + 1) / ((n_declared or 0) + 2)
    declared_weight = np.log(reliability * max(n_languages - 1, 1) / (1 - reliability))

    declared_col, key_col, prior_col = (
        unique_column_name(docs, base) for base in ("claim", "key", "prior")
    )
    priors = _host_priors(host_stats, n_languages).select(F.xxhash64("host"), "prior")
    keyed = docs.withColumns({declared_col: declared_index, key_col: F.xxhash64(host)})
    joined = skew_join(
        keyed, store(priors.toDF(key_col, prior_col)), key_col, "text", n_languages
    )

    def predict_batch(batch):
        log_likelihoods = broadcast_model.value.log_likelihoods(batch["text"])
        is_declared = batch[declared_col].to_numpy()[:, None] == np.arange(n_languages)
        prior = from_list_array(batch[prior_col])[0].reshape(-1, n_languages)
        posterior = _softmax(
            log_likelihoods + declared_weight * is_declared + np.log(prior)
        )
        posterior[~log_likelihoods.any(axis=1)] = (
            np.arange(n_languages) == n_languages - 1
        )
        best = posterior.argmax(axis=1)
        confidence = posterior.max(axis=1)
        accepted = (best < n_languages - 1) & (confidence >= min_confidence)
        return pa.StructArray.from_arrays(
            [
                pa.array(broadcast_model.value.languages).take(best),
                confidence,
                accepted,
            ],
            ["code", "confidence", "accepted"],
        )

    result_type = StructType.fromDDL("code string, confidence double, accepted boolean")
    scored = with_computed_column(
        joined,
        StructField(name, result_type),
        predict_batch,
        ["text", declared_col, prior_col],
    )
    return scored.drop(declared_col, key_col, prior_col)


def _host_priors(hosts: DataFrame, n_languages: int) -> DataFrame:
    """Compute each host's ``prior`` by hierarchically smoothing the summed language ``shares``."""

    def smooth(parent_prior: Column) -> Column:
        total = F.aggregate(
            "shares", F.lit(PRIOR_STRENGTH), lambda acc, share: acc + share
        )
        return F.zip_with(
            "shares",
            parent_prior,
            lambda share, prob: (share + PRIOR_STRENGTH * prob) / total,
        )

    hosts = hosts.select(
        "shares",
        F.substring_index("host", ".", -1).alias("suffix"),
        F.substring_index("host", ".", -2).alias("domain"),
        "host",
    )
    uniform = F.array_repeat(F.lit(1 / n_languages), n_languages)
    corpus_prior = (
        hosts.agg(_sum_elementwise("shares", n_languages))
        .select(smooth(uniform))
        .first()[0]
    )
    priors = hosts.groupBy("suffix").agg(_sum_elementwise("shares", n_languages))
    priors = priors.select("suffix", smooth(F.lit(corpus_prior)).alias("prior"))
    for parent, level in (("suffix", "domain"), ("domain", "host")):
        level_shares = hosts.groupBy(parent, level).agg(
            _sum_elementwise("shares", n_languages)
        )
        # A name equal to its parent inherits the prior unchanged, to avoid double counting.
        inherited = F.col("prior")
        prior = F.when(F.col(level) == F.col(parent), inherited).otherwise(
            smooth(inherited)
        )
        priors = skew_join(level_shares, store(priors), parent, level).select(
            level, prior.alias("prior")
        )
    return priors


def _sum_elementwise(column: str, size: int) -> Column:
    sums = (
        F.coalesce(F.sum(F.col(column)[index]), F.lit(0.0)) for index in range(size)
    )
    return F.array(*sums).alias(column)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, the URL's ``host``, and the HTML's ``declared`` language and ``text``.

    Menus and footers are stripped because they often use the site's language, not the page's.
    """
    non_content_pattern = (
        r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    )
    text = F.regexp_replace(
        F.regexp_replace("html", non_content_pattern, " "), r"<[^<>]*+>|&#?\w++;", " "
    )
    declared = F.regexp_extract(
        "html", r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([\w-]+)""", 1
    )
    host = F.regexp_extract(
        "url", r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return pages.select("page_id", host, declared, text).toDF(
        "page_id", "host", "declared", "text"
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page with a model trained on the labelled documents."""
    model = TextModel.fit(read_input(spark, data_dir, "documents"), F.col("lang"))
    pages = extract_page_features(read_input(spark, data_dir, "pages"))
    scored = identify_language(pages, model, F.col("declared"), F.col("host"))
    predictions = scored.select("page_id", "host", "declared", "language.*")
    return predictions.withColumnRenamed("code", "lang")
