"""URL filtering with allow/block rules, falling back to a character n-gram likelihood ratio.

One variable-order Markov model is trained on the URLs that the rules allow and one on those they
block, smoothed as in Witten and Bell, "The Zero-Frequency Problem" (1991). The models are count
tables over all those URLs. A URL's score is the difference between its two per-character
log-likelihoods, calibrated to a probability by a logistic regression fitted on held-out URLs.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.text import ascii_lower, null_to_empty
from airtally.llm.rows import join_details
from airtally.operators.joins import shuffle_partitions
from airtally.scratch import materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# Maximum context length of the models, in characters.
NGRAM_ORDER = 4

# One in this many rule-matched URLs is held out to calibrate the scores.
CALIBRATION_FOLDS = 5

_BEGIN, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256

# Log-ratios are summed as integer multiples of this unit, so the sum is order-independent.
_LOG_RATIO_UNIT = 1e-9


class UrlRule(NamedTuple):
    """Matches `host` and its subdomains, for any path that starts with `path`."""

    verdict: str
    host: str
    path: str


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, and the longest matching `rule` and its `verdict`.

    `rule` and `verdict` are null if no rule matches. The host follows the first `://` and is
    ASCII-lowercased. A URL that is null or lacks `://` has an empty host and path. Ties between
    equally long rules go to the one listed first.
    """
    url, url_pattern = null_to_empty("url"), r"://([^/?#]*)([^?#]*)"
    parsed = pages.select(
        "page_id",
        url.alias("url"),
        ascii_lower(F.regexp_extract(url, url_pattern, 1)).alias("host"),
        F.regexp_extract(url, url_pattern, 2).alias("path"),
    )
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = NGRAM_ORDER,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per page with the `apply_rules` columns, `log_ratio` and `block_probability`.

    A page that matches no rule is blocked if that probability, which assumes equal class priors,
    exceeds `threshold`. If the held-out URLs do not include both verdicts, calibration is not
    possible and every probability is 0.5. URLs are deduplicated across pages, a null URL is scored
    as the empty string, and other columns are ignored.
    """
    labelled_pages = apply_rules(pages, rules).withColumn(
        "url_key", F.unhex(F.sha2("url", 256))
    )
    is_holdout = F.xxhash64("url") % CALIBRATION_FOLDS == 0
    urls = materialize(
        labelled_pages.select(
            "url_key", "url", "verdict", is_holdout.alias("held_back")
        )
        .distinct()
        .repartition(shuffle_partitions(pages), "url_key")
    )
    ngrams = urls.select("url_key", "verdict", "held_back", _char_ngrams("url", order))
    scores = materialize(
        join_details(ngrams, _ngram_log_ratios(ngrams, order), "gram")
        .groupBy("url_key", "verdict", "held_back")
        .agg((F.sum("units") * _LOG_RATIO_UNIT / F.count("*")).alias("log_ratio"))
    )
    slope, intercept = _fit_calibration(
        scores.filter("held_back AND verdict IS NOT NULL")
    )
    probability = 1 / (1 + F.exp(-(slope * F.col("log_ratio") + intercept)))
    prediction = F.when(probability > threshold, BLOCK).otherwise(ALLOW)
    return (
        join_details(labelled_pages, scores.select("url_key", "log_ratio"), "url_key")
        .withColumns(
            {
                "verdict": F.coalesce("verdict", prediction),
                "block_probability": probability,
            }
        )
        .drop("url_key")
    )


def _char_ngrams(url_col: str, order: int) -> Column:
    """Explode a URL into one n-gram per character and end marker, with `order` context characters."""
    padded = F.concat(F.lit(_BEGIN * order), url_col, F.lit(_END))
    ngram_pattern = F.lit(rf"(?s)(?=(.{{{order + 1}}})).")
    return F.explode(F.regexp_extract_all(padded, ngram_pattern, 1)).alias("gram")


def _ngram_log_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Return the block/allow log-ratio of each distinct `gram`'s last character, in `units`."""
    is_training = {
        verdict: ~F.col("held_back") & (F.col("verdict") == verdict)
        for verdict in VERDICTS
    }
    counts = materialize(
        ngrams.groupBy("gram").agg(
            *(F.count_if(is_training[v]).alias(v) for v in VERDICTS)
        )
    )
    suffixes = (
        counts.withColumn("size", F.expr(f"explode(sequence(1, {order + 1}))"))
        .withColumn("event", F.expr("right(gram, size)"))
        .withColumn("context", F.expr("left(event, size - 1)"))
    )
    events = materialize(
        suffixes.groupBy("event", "context").agg(*(F.sum(v).alias(v) for v in VERDICTS))
    )
    contexts = events.groupBy("context").agg(
        *(F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS),
        *(
            F.count_if(F.col(verdict) > 0).alias(f"{verdict}_kinds")
            for verdict in VERDICTS
        ),
    )
    model = join_details(events, contexts, "context").drop("context")
    backoff_chains = (
        join_details(suffixes.select("gram", "size", "event"), model, "event")
        .groupBy("gram")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", *model.columns))).alias(
                "ladder"
            )
        )
    )
    ratio = _smoothed_probability("ladder", BLOCK) / _smoothed_probability(
        "ladder", ALLOW
    )
    return backoff_chains.select(
        "gram", F.round(F.log(ratio) / _LOG_RATIO_UNIT).cast("long").alias("units")
    )


def _smoothed_probability(backoff_col: str, verdict: str) -> Column:
    """Return the Witten-Bell smoothed probability under the `verdict` model.

    Each context is interpolated with the next shorter one, weighted by the number of distinct
    characters seen after it.
    """

    def interpolate(lower_order: Column, stats: Column) -> Column:
        count = stats[verdict]
        total = stats[f"{verdict}_total"]
        num_distinct = stats[f"{verdict}_kinds"]
        return F.when(
            total > 0, (count + num_distinct * lower_order) / (total + num_distinct)
        ).otherwise(lower_order)

    return F.aggregate(backoff_col, F.lit(_UNSEEN_PROBABILITY), interpolate)


def _fit_calibration(scores: DataFrame) -> tuple[float, float]:
    """Return the slope and intercept of a class-balanced, L2-regularised logistic regression.

    It is fitted on a histogram, which stays small because a score is a mean of log-probabilities.
    """
    bins = (
        scores.groupBy(F.round("log_ratio", 2), F.col("verdict") == BLOCK)
        .count()
        .collect()
    )
    if len({blocked for _, blocked, _ in bins}) < 2:
        return 0.0, 0.0
    score, blocked, count = np.array(sorted(bins), float).T
    weight = (
        count
        * count.sum()
        / 2
        / np.bincount(blocked.astype(int), count)[blocked.astype(int)]
    )
    features = np.stack([score, np.ones_like(score)])
    coefficients = np.zeros(2)
    for _ in range(50):
        probability = (1 + np.tanh(coefficients @ features / 2)) / 2
        gradient = features @ (weight * (probability - blocked)) + coefficients
        hessian = features * (
            weight * probability * (1 - probability)
        ) @ features.T + np.eye(2)
        coefficients -= np.linalg.solve(hessian, gradient)
    return float(coefficients[0]), float(coefficients[1])
