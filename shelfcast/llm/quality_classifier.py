"""Score document quality from its text and source site using hierarchical empirical Bayes.

Classifier scores are aggregated per path and per host over the whole corpus. Each host's mean is
shrunk toward the corpus mean, and each path's mean toward its host's, with stronger shrinkage for
smaller groups. Between-site variance is estimated from the same aggregates. The path's estimate then
replaces the corpus mean as the prior for each of its documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.fault_model import FaultModel
from shelfcast.llm.rows import prepare_filter_keys, row_key, spare_name, stored
from shelfcast.llm.text import null_to_empty
from shelfcast.operators.frames import lookup

KEEP_THRESHOLD = 0.5

# Site priors are clipped to [epsilon, 1 - epsilon], so a clearly good text is still kept on a bad site.
_SITE_EPSILON = 0.02
_TEXT_EPSILON = 1e-9


def extract_url_site(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's ``host`` (the host name without ``www.``) and ``path`` (its first directory)."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


@dataclass(frozen=True)
class _Prior:
    """The corpus mean and the prior strengths (pseudo-counts, in documents) used to shrink host and path means."""

    mean: float
    host_strength: float
    path_strength: float


def _estimate_prior(host_stats: DataFrame) -> _Prior:
    """Estimate the prior by the method of moments, using a nested ANOVA with unequal group sizes."""
    terms = {
        name: F.col(name)
        for name in ("n", "total", "squares", "n_paths", "path_fit", "path_pairs")
    } | {
        "n_hosts": F.lit(1),
        "host_fit": F.col("total") ** 2 / F.col("n"),
        "host_pairs": F.col("n") ** 2,
        "path_size": F.col("path_pairs") / F.col("n"),
    }
    sums = host_stats.agg(
        *[F.sum(term).alias(name) for name, term in terms.items()]
    ).first()
    if not sums.n:
        return _Prior(0.5, 1.0, 1.0)

    def estimate_variance(
        sum_squares: float, weight: float, default: float = 0.0
    ) -> float:
        return max(sum_squares / weight if weight > 1e-6 else default, 1e-12)

    mean = sums.total / sums.n
    # If no path has two documents, there is no evidence of a site effect, so treat all variance as within-path.
    within_var = estimate_variance(
        sums.squares - sums.path_fit,
        sums.n - sums.n_paths,
        sums.squares / sums.n - mean**2,
    )
    path_var = estimate_variance(
        sums.path_fit - sums.host_fit - (sums.n_paths - sums.n_hosts) * within_var,
        sums.n - sums.path_size,
    )
    noise = (sums.n_hosts - 1) * within_var + (
        sums.path_size - sums.path_pairs / sums.n
    ) * path_var
    host_var = estimate_variance(
        sums.host_fit - sums.total * mean - noise, sums.n - sums.host_pairs / sums.n
    )
    return _Prior(
        mean,
        max((within_var + path_var) / host_var, 1.0),
        max(within_var / path_var, 1.0),
    )


def _log_odds(prob: Column, epsilon: float) -> Column:
    prob = F.least(F.greatest(prob, F.lit(epsilon)), F.lit(1 - epsilon))
    return F.log(prob / (1 - prob))


def pool_by_site(scores: DataFrame) -> DataFrame:
    """Add ``host_quality, path_quality, quality`` to rows with ``host, path, text_quality``.

    Site estimates are leave-one-out, so a document's own text is not counted twice. Documents with a
    null host keep their text score. A null path is treated as the host's empty path. Sums use map-side
    aggregation, and adaptive query execution handles skew from large sites in the single join back.
    """
    site_col = spare_name("site")
    text_quality = F.col("text_quality")
    scores = scores.withColumn("path", null_to_empty("path"))
    path_stats = scores.dropna(subset="host").groupBy("host", "path")
    path_stats = path_stats.agg(
        F.count("*").alias("n"),
        F.sum(text_quality).alias("total"),
        F.sum(text_quality**2).alias("squares"),
    )
    path_stats = stored(path_stats, "path-quality")
    host_stats = path_stats.groupBy("host").agg(
        F.count("*").alias("n_paths"),
        F.sum(F.col("total") ** 2 / F.col("n")).alias("path_fit"),
        F.sum(F.col("n") ** 2).alias("path_pairs"),
        *[F.sum(name).alias(name) for name in ("n", "total", "squares")],
    )
    prior = _estimate_prior(host_stats)
    site_stats = lookup(
        path_stats,
        host_stats.select("host", F.struct("n", "total").alias("whole_host")),
        "host",
    )
    site_stats = stored(
        site_stats.select(
            "host", "path", F.struct("n", "total", "whole_host").alias(site_col)
        ),
        "site-quality",
    )

    def shrink_mean(stats: Column, prior_mean: Column, strength: float) -> Column:
        return F.coalesce(
            (stats.total - text_quality + strength * prior_mean)
            / (stats.n - 1 + strength),
            prior_mean,
        )

    host_quality = shrink_mean(
        F.col(site_col).whole_host, F.lit(prior.mean), prior.host_strength
    )
    path_quality = shrink_mean(F.col(site_col), host_quality, prior.path_strength)
    logit_shift = _log_odds(path_quality, _SITE_EPSILON) - _log_odds(
        F.lit(prior.mean), _SITE_EPSILON
    )
    quality = 1 / (1 + F.exp(-_log_odds(text_quality, _TEXT_EPSILON) - logit_shift))
    estimates = {
        "host_quality": host_quality,
        "path_quality": path_quality,
        "quality": quality,
    }
    rounded = {name: F.round(estimate, 6) for name, estimate in estimates.items()}
    return (
        lookup(scores, site_stats, "host", "path").withColumns(rounded).drop(site_col)
    )


def _score_documents(
    docs: DataFrame,
    model: FaultModel,
    host: Column,
    path: Column,
    key: Column,
    text_col: str,
) -> DataFrame:
    site_cols = [host.cast("string").alias("host"), path.cast("string").alias("path")]
    predictions = docs.select(key, *site_cols, model.chances(text_col).alias("faults"))
    no_fault_prob = F.lit(1.0)
    for name in model.detectors:
        no_fault_prob *= 1 - F.col("faults")[name]
    return pool_by_site(
        stored(
            predictions.withColumn("text_quality", F.round(no_fault_prob, 9)),
            "text-quality",
        )
    )


def score_quality(
    docs: DataFrame,
    model: FaultModel,
    host: Column,
    path: Column,
    threshold: float = KEEP_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, host, path, faults, text_quality, host_quality, path_quality, quality, kept`` per row.

    ``text_quality`` is the probability that the full text has none of the model's ``faults``, and
    ``quality`` is that probability conditioned on the site as well; see ``pool_by_site``. ``kept`` is
    true when ``quality`` is at least ``threshold``.

    Null text is scored as empty. Duplicate rows and null ids are preserved, and each counts toward
    its site's statistics. Empty input gives empty output. Other columns are not read.
    Texts are read once and never shuffled.
    """
    scores = _score_documents(
        docs, model, host, path, F.col(id_col).alias("doc_id"), text_col
    )
    return scores.withColumn("kept", F.col("quality") >= threshold)


def drop_low_quality(
    docs: DataFrame,
    model: FaultModel,
    host: Column,
    path: Column,
    threshold: float = KEEP_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all their columns.

    Rows with the same id and text are filtered as a group: all are kept if any of them passes.
    """
    key_col = spare_name("row")
    docs = docs.withColumn(key_col, row_key(id_col, text_col))
    max_scores = (
        _score_documents(docs, model, host, path, F.col(key_col), text_col)
        .groupBy(key_col)
        .agg(F.max("quality").alias("quality"))
    )
    rejected_keys = stored(
        max_scores.filter(F.col("quality") < threshold).select(key_col),
        "rejected-documents",
    )
    return docs.join(prepare_filter_keys(rejected_keys), key_col, "left_anti").drop(
        key_col
    )
