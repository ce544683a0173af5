"""Classify URLs using explicit rules, falling back to host reputation.

A host's bad-page rate has a beta prior centered on the rate of the other hosts in its registered
domain. The domain's prior is centered on the rest of its suffix, and the suffix's on all pages.
Each level's prior strength is estimated from the variance among siblings (empirical Bayes). As a
result, a single bad page does not block a host, and an unseen host inherits its domain's reputation.

Only built-in DataFrame functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.joins import join_lookup
from sensorlake.llm.texts import sanitize_text
from sensorlake.sources.scratch import materialize

# Common two-label public suffixes. Pass the full Public Suffix List for a real crawl.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.ar",
    "com.au",
    "net.au",
    "org.au",
    "com.br",
    "gov.br",
    "org.br",
    "com.cn",
    "co.in",
    "co.jp",
    "co.kr",
    "com.mx",
    "co.nz",
    "com.tr",
    "co.za",
    "blogspot.com",
    "github.io",
)

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_HOST_LEVELS = ("suffix", "domain", "site")
# Prior strength as a pseudo-count of pages: minimum, maximum, and default when data is insufficient.
_LEAST_STRENGTH = 2.0
_MOST_STRENGTH = 1000.0
_DEFAULT_STRENGTH = 10.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block ``verdict`` for paths starting with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Classify each ``url`` in ``pages``, given ``outcomes`` with a ``url`` and a boolean ``bad`` label.

    Returns ``page_id``, ``host``, ``path``, the matched ``rule``, the ``verdict``, and the host's
    posterior ``bad_rate`` with its lower bound ``bad_rate_lower``. The longest matching rule applies,
    with ties going to the first. If no rule matches, a page is blocked when the bound exceeds
    ``max_bad_rate``. The bound uses the normal approximation of the beta posterior at ``confidence``.

    A null URL, or one without ``://``, has an empty host and path and is treated as an unseen host.
    Null outcomes are ignored, and duplicate outcomes each count. With no outcomes, only rules can
    block a page. URLs are never truncated. Duplicate pages and null IDs are preserved, and other
    columns are ignored.
    """
    parsed_df = pages.select("page_id", *_parse_host_and_path())
    labeled_df = outcomes.filter(F.col("bad").isNotNull()).select(
        *_parse_host_and_path(), "bad"
    )
    host_counts_df = (
        labeled_df.filter(F.col("host") != "")
        .select("host", F.lit(1).alias("n"), F.col("bad").cast("int").alias("k"))
        .union(parsed_df.select("host", F.lit(0), F.lit(0)))
        .groupBy("host")
        .agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    )
    reputations_df = _compute_reputations(
        host_counts_df, NormalDist().inv_cdf(confidence), public_suffixes
    )
    reputation_verdict = F.when(
        F.col("bad_rate_lower") > max_bad_rate, "block"
    ).otherwise("allow")
    matched_rule = _match_rule(rules)
    return join_lookup(parsed_df, reputations_df, ["host"]).select(
        "page_id",
        "host",
        "path",
        matched_rule.rule.alias("rule"),
        F.coalesce(matched_rule.verdict, reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_lower",
    )


def _parse_host_and_path() -> list[Column]:
    host, path = (
        F.regexp_extract(sanitize_text("url"), _URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    return [
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = F.col("host"), F.col("path")
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _compute_reputations(
    host_counts_df: DataFrame, z_score: float, public_suffixes: Sequence[str]
) -> DataFrame:
    """Compute the posterior bad rate of each ``host`` from ``k`` bad pages out of ``n`` labeled ones."""
    hosts_df = materialize(
        _with_host_hierarchy(host_counts_df, public_suffixes), "hosts"
    )
    counts_by_level = {
        level: hosts_df.groupBy(*_HOST_LEVELS[: depth + 1]).agg(
            F.sum("n").alias("n"), F.sum("k").alias("k")
        )
        for depth, level in enumerate(_HOST_LEVELS)
    }
    total_labeled, total_bad = (
        value or 0 for value in hosts_df.select(F.sum("n"), F.sum("k")).first()
    )
    strengths = _estimate_prior_strengths(counts_by_level)
    for level, counts_df in counts_by_level.items():
        hosts_df = join_lookup(
            hosts_df,
            counts_df.select(level, F.struct("n", "k").alias(f"{level}_pages")),
            [level],
        )

    mean = F.lit((total_bad + 1) / (total_labeled + 2))
    for level, child_level in zip(_HOST_LEVELS, (*_HOST_LEVELS[1:], None)):
        # Exclude the child's own pages so they are not double-counted in its prior.
        n, k = (
            F.col(f"{level}_pages.{name}")
            - (F.col(f"{child_level}_pages.{name}") if child_level else 0)
            for name in "nk"
        )
        weight = n + strengths[level]
        mean = (k + strengths[level] * mean) / weight
    lower_bound = F.greatest(
        mean - z_score * F.sqrt(mean * (1 - mean) / (weight + 1)), F.lit(0.0)
    )
    return hosts_df.select(
        "host", mean.alias("bad_rate"), lower_bound.alias("bad_rate_lower")
    )


def _with_host_hierarchy(df: DataFrame, public_suffixes: Sequence[str]) -> DataFrame:
    """Add ``site`` (the host without user info or port), its registered ``domain`` and public ``suffix``."""
    site = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    is_ip_address = F.col("site").rlike(r"\A([0-9.]+|\[.*\])\z")
    depths = sorted({suffix.count(".") + 1 for suffix in public_suffixes}, reverse=True)
    matched_depths = [
        F.when(F.substring_index("site", ".", -depth).isin(*public_suffixes), depth)
        for depth in depths
    ]
    suffix_depth = F.coalesce(*matched_depths, F.lit(1))

    def extract_last_labels(n_labels: Column) -> Column:
        labels = F.call_function(
            "substring_index", F.col("site"), F.lit("."), -n_labels
        )
        return F.when(is_ip_address, F.col("site")).otherwise(labels)

    return df.withColumn("site", site).withColumns(
        {
            "suffix": extract_last_labels(suffix_depth),
            "domain": extract_last_labels(suffix_depth + 1),
        }
    )


def _estimate_prior_strengths(
    counts_by_level: dict[str, DataFrame],
) -> dict[str, float]:
    """Estimate each level's beta-binomial prior strength from the intraclass correlation among siblings."""
    n, k, strengths = F.col("n"), F.col("k"), {}
    for depth, (level, counts_df) in enumerate(counts_by_level.items()):
        anova_df = (
            counts_df.filter(n > 0)
            .groupBy(*_HOST_LEVELS[:depth])
            .agg(
                (F.sum(k / n * k) - F.sum(k) / F.sum(n) * F.sum(k)).alias("between"),
                F.sum(k - k / n * k).alias("within"),
                (F.count("*") - 1).alias("between_freedom"),
                F.sum(n - 1).alias("within_freedom"),
                (F.sum(n) - F.sum(n.cast("double") * n) / F.sum(n)).alias("pages"),
            )
        )
        totals = anova_df.select(
            *(F.sum(name).alias(name) for name in anova_df.columns[depth:])
        ).first()
        strengths[level] = _estimate_level_strength(**totals.asDict())
    return strengths


def _estimate_level_strength(
    between, within, between_freedom, within_freedom, pages
) -> float:
    if not between_freedom or between_freedom < 0 or not within_freedom:
        return _DEFAULT_STRENGTH
    within_variance = within / within_freedom
    between_variance = (between / between_freedom - within_variance) / (
        pages / between_freedom
    )
    if between_variance <= 0:
        return _MOST_STRENGTH
    return min(max(within_variance / between_variance, _LEAST_STRENGTH), _MOST_STRENGTH)
