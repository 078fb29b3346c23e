"""Score document quality by combining a text classifier with per-site quality rates.

The classifier gives each text a log-likelihood ratio of good versus bad. Its predictions are
aggregated by path and by host to estimate the share of good documents at each level. Each share
has a beta prior centred on its parent level, with a strength estimated from the between-site
variance at that level. Sparse sites and uninformative levels therefore shrink towards the global
share. The final score uses the path's share as a prior and updates it with the likelihood ratio.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import join_with_auto_broadcast, carry, unpack_rows
from tidemark.llm.words import distinct_pairs, build_shingle_sets, split_words
from tidemark.llm.workers import make_text_udf
from tidemark.operators.skew import lookup_join
from tidemark.sources.workspace import materialize

# Word patterns whose frequencies are used as features: alphabetic, short, sentence-ending,
# followed by a comma, containing a digit, and entirely non-alphanumeric.
_WORD_SHAPES = (
    r"^\pL+[.,;:!?]?$",
    r"^\pL{1,3}$",
    r"\pL[.!?]$",
    r",$",
    r"\pN",
    r"^[^\pL\pN]+$",
)
_FEATURES_TYPE = pa.list_(pa.float64())

_KNOT_QUANTILES = (0.05, 0.5, 0.95)
# Minimum standard deviation, so that standardisation does not amplify near-constant features.
_MIN_SPREAD = 0.01
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25
# Bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e9


def url_host(url: Column) -> Column:
    """Return the lower-case URL host without a leading ``www.``, or null for a malformed URL."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Return the first directory of the URL path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    *,
    threshold: float = 0.5,
    max_training_rows: int = 20_000,
) -> DataFrame:
    """Score ``docs`` (doc_id, text) with a model trained on ``labels`` (doc_id, quality 0 or 1).

    Adds ``text_score`` (classifier only), ``host_share`` and ``path_share`` (leave-one-out
    posterior shares of good documents), ``quality_score`` and ``keep``. Input columns with these
    names are replaced and all others pass through. The classifier is trained on at most
    ``max_training_rows`` labelled documents, sampled by hash; site statistics use all documents.

    Every row is scored on its full text, including duplicates and rows with a null id. Null texts
    and texts with no words score 0 and are excluded from site statistics. A null host or path is
    treated as a regular value. Null labels are ignored and conflicting labels are averaged. With no
    labels, every text that has words scores 0.5. The threshold is inclusive. Empty input produces
    empty output.
    """
    site = F.struct(
        host.cast("string").alias("host"), path.cast("string").alias("path")
    )
    features = make_text_udf(docs.sparkSession, _extract_text_features, _FEATURES_TYPE)(
        "text"
    )
    features_df = materialize(
        docs.select("doc_id", site.alias("site"), features.alias("features")),
        "features",
    ).filter("features IS NOT NULL")
    classifier = _Classifier.fit(
        *_sample_training_data(features_df, labels, max_training_rows)
    )
    text_logit = classifier.logit(F.col("features"))

    path_counts = features_df.groupBy("site").agg(
        F.count("*").alias("docs"), F.sum(_sigmoid(text_logit)).alias("good")
    )
    site_stats = _Sites.estimate(materialize(path_counts, "sites"))

    scored = carry(docs, site=site, features=features).withColumn(
        "text_logit", text_logit
    )
    scored = join_with_auto_broadcast(
        scored.drop("features"), site_stats.counts, ["site"], "left"
    )
    scored = site_stats.with_shares(
        scored.withColumn("text_score", _sigmoid(F.col("text_logit")))
    )
    log_likelihood_ratio = F.col("text_logit") - classifier.base_logit
    posterior = _sigmoid(
        log_likelihood_ratio + F.ln("path_share") - F.log1p(-F.col("path_share"))
    )
    scored = (
        scored.withColumn("quality_score", posterior)
        .fillna(0.0, ["text_score", "quality_score"])
        .withColumn("keep", F.col("quality_score") >= threshold)
    )
    return unpack_rows(
        scored, "text_score", "host_share", "path_share", "quality_score", "keep"
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _extract_text_features(texts: pa.Array) -> pa.Array:
    """Extract surface features for any space-delimited language; null for texts with no words."""
    words = split_words(texts)
    vocabulary = words.vocabulary
    text_indices = words.owners
    word_counts = np.maximum(words.counts, 1)

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values, len(texts)) / word_counts

    shapes = [pc.match_substring_regex(vocabulary, pattern) for pattern in _WORD_SHAPES]
    shapes += [pc.utf8_is_upper(vocabulary), pc.utf8_is_title(vocabulary)]
    shapes.append(pc.ln(pc.utf8_length(vocabulary)))
    is_consecutive_repeat = np.diff(text_indices << 32 | words.codes, prepend=-1) == 0
    distinct_words = np.bincount(
        distinct_pairs(text_indices, words.codes)[0], minlength=len(texts)
    )
    distinct_trigrams = np.array(
        [len(trigrams) for trigrams in build_shingle_sets(words, 3)]
    )
    line_counts = pc.count_substring(texts, "\n").fill_null(0).to_numpy() + 1
    columns = [
        *(
            mean_per_text(shape.to_numpy(zero_copy_only=False)[words.codes])
            for shape in shapes
        ),
        mean_per_text(is_consecutive_repeat),
        distinct_words / word_counts,
        distinct_trigrams / np.maximum(word_counts - 2, 1),
        np.log(word_counts),
        np.log(word_counts / line_counts),
    ]
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(columns)
    values = np.column_stack(columns).ravel()
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(words.counts == 0))


def _sample_training_data(
    features_df: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for up to ``max_rows`` labelled documents, lowest hash first."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    labelled = lookup_join(features_df.drop("site"), doc_labels.dropna(), ["doc_id"])
    sample_key = F.xxhash64("doc_id", "features") / 2.0**64 + 0.5
    # Prefilter, or every partition would send its own ``max_rows`` rows to the final limit.
    prefiltered = labelled.filter(sample_key <= 2 * max_rows / max(labelled.count(), 1))
    sample = (
        prefiltered.orderBy(sample_key)
        .limit(max_rows)
        .select("features", "label")
        .toArrow()
    )
    return np.array(sample["features"].to_pylist()), sample["label"].to_numpy()


@dataclass(frozen=True)
class _Classifier:
    """Logistic regression on a piecewise linear function of each feature.

    Each feature is expanded into one clipped value per segment between adjacent ``knots``. Values
    outside the training range are therefore treated as the training minimum or maximum.
    """

    base_logit: float
    intercept: float
    knots: np.ndarray
    slopes: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "_Classifier":
        num_positive = labels.sum()
        base_logit = float(
            np.log((num_positive + 1) / (len(labels) - num_positive + 1))
        )
        if num_positive in (0, len(labels)):
            return cls(base_logit, base_logit, np.empty((0, 0)), np.empty((0, 0)))
        knots = np.quantile(features, [0, *_KNOT_QUANTILES, 1], axis=0).T
        segments = np.clip(features[:, :, None], knots[:, :-1], knots[:, 1:])
        means = segments.mean(axis=0)
        scales = np.maximum(features.std(axis=0), _MIN_SPREAD)[:, None]
        standardised = ((segments - means) / scales).reshape(len(labels), -1)
        weights = _fit_ridge_logistic(
            np.column_stack([np.ones(len(labels)), standardised]), labels
        )
        slopes = weights[1:].reshape(means.shape) / scales
        return cls(
            base_logit, float(weights[0] - (slopes * means).sum()), knots, slopes
        )

    def logit(self, features: Column) -> Column:
        total = F.when(features.isNotNull(), self.intercept)
        for feature_idx, (knots, slopes) in enumerate(
            zip(self.knots.tolist(), self.slopes.tolist())
        ):
            total += sum(
                slope
                * F.least(F.greatest(features[feature_idx], F.lit(low)), F.lit(high))
                for low, high, slope in zip(knots, knots[1:], slopes)
                if low < high
            )
        return total


def _fit_ridge_logistic(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression weights using Newton's method with step halving.

    The first weight (the intercept) is not penalised, so the mean prediction equals the mean label.
    """
    penalties = np.append(0, np.full(design.shape[1] - 1, _RIDGE_PENALTY))

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + penalties @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probabilities - labels) + penalties * weights
        hessian = (design.T * (probabilities * (1 - probabilities))) @ design + np.diag(
            penalties
        )
        step = np.linalg.solve(hessian, gradient)
        weights = min((weights - step / 2**halvings for halvings in range(4)), key=loss)
    return weights


@dataclass(frozen=True)
class _Sites:
    """Per-path and per-host document counts, and the priors estimated from them."""

    counts: DataFrame
    global_share: float
    host_strength: float
    path_strength: float

    @classmethod
    def estimate(cls, path_counts: DataFrame) -> "_Sites":
        """Estimate priors from each path's total (``docs``) and expected ``good`` counts."""
        path_counts = path_counts.withColumn("host", F.struct("site.host"))
        host_counts = path_counts.groupBy("host").agg(
            F.sum("docs").alias("host_docs"), F.sum("good").alias("host_good")
        )
        total_good, total_docs = host_counts.agg(
            F.sum("host_good"), F.sum("host_docs")
        ).first()
        global_share = ((total_good or 0) + 1) / ((total_docs or 0) + 2)
        host_strength = _estimate_prior_strength(
            host_counts,
            "host_good",
            "host_docs",
            F.lit(global_share),
            F.lit(total_docs),
        )
        counts = materialize(
            lookup_join(path_counts, host_counts, ["host"]).drop("host"), "sites"
        )
        host_share = (F.col("host_good") + 2 * global_share) / (F.col("host_docs") + 2)
        path_strength = _estimate_prior_strength(
            counts, "good", "docs", host_share, F.col("host_docs")
        )
        return cls(counts, global_share, host_strength, path_strength)

    def with_shares(self, scored: DataFrame) -> DataFrame:
        """Add leave-one-out posterior shares, so that a document's own text is not counted twice.

        For the same reason, a path's prior is estimated only from the host's other paths.
        """
        text_score = F.col("text_score")

        def smooth_share(
            num_good: Column, num_docs: Column, prior: Column | float, strength: float
        ) -> Column:
            share = (num_good + strength * prior) / (num_docs + strength)
            return F.when(
                text_score.isNotNull(),
                F.least(F.greatest(share, F.lit(1e-6)), F.lit(1 - 1e-6)),
            )

        def host_share_excluding(num_good: Column, num_docs: Column | int) -> Column:
            remaining_counts = (
                F.col("host_good") - num_good,
                F.col("host_docs") - num_docs,
            )
            return smooth_share(
                *remaining_counts, self.global_share, self.host_strength
            )

        path_prior = host_share_excluding(F.col("good"), F.col("docs"))
        # The path prior combines the uncertainty of the host share with the between-path variance.
        effective_host_docs = self.host_strength + F.col("host_docs") - F.col("docs")
        strength = (
            effective_host_docs
            * self.path_strength
            / (effective_host_docs + self.path_strength + 1)
        )
        path_share = smooth_share(
            F.col("good") - text_score, F.col("docs") - 1, path_prior, strength
        )
        return scored.withColumns(
            {
                "host_share": host_share_excluding(text_score, 1),
                "path_share": path_share,
            }
        )


def _estimate_prior_strength(
    site_counts: DataFrame,
    good_col: str,
    docs_col: str,
    parent_share: Column,
    parent_docs: Column,
) -> float:
    """Estimate the beta prior's pseudo-count by the method of moments (Kleinman 1973).

    The variance of site shares around their parent share, in excess of sampling variance, gives
    the intraclass correlation r of documents in a site. The matching prior strength is 1 / r - 1.
    """
    size = F.col(docs_col).cast("double")
    sampling_var = parent_share * (1 - parent_share) * (1 - size / parent_docs)
    observed_var = size * (F.col(good_col) / size - parent_share) ** 2
    with_siblings = site_counts.filter(size < parent_docs)
    excess_var, max_excess_var = with_siblings.agg(
        F.sum(observed_var - sampling_var), F.sum(sampling_var * (size - 1))
    ).first()
    if not max_excess_var or excess_var <= 0:
        return _STRONGEST_PRIOR
    return min(max(max_excess_var / excess_var - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
