"""URL filtering by explicit rules and a learned tree of path templates, using only SQL functions.

The paths of each host form a tree, with numbers and identifiers replaced by placeholders. At each
level, branches that have too little support, or whose labels do not differ from their siblings',
are merged into the wildcard ``*`` along with their subtrees. This produces templates such as
``/tag/*/page/{n}``. A template is blocked if its labelled pages are mostly bad, after smoothing
towards the host's rate so that a few labels are not enough to block it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import temp_column_name
from marketlake.llm.staging import broadcast_if_small, scratch_tables
from marketlake.operators.frames import join_null_safe, union_all, with_group_totals
from marketlake.session import checkpoint

ALLOW, BLOCK = "allow", "block"

# URL keywords that indicate gambling, drug sales, adult content or advertising.
UNWANTED_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
)

_IDENTIFIER_PATTERN = (
    r"(?<![0-9A-Za-z])(?=[-A-Fa-f]{0,15}[0-9])[-0-9A-Fa-f]{16,64}(?![0-9A-Za-z])"
)
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


class UrlRule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, line: str) -> UrlRule:
        """Parse a rule such as ``block example.com/ads/``."""
        verdict, pattern = line.split()
        host, slash, path = pattern.partition("/")
        return cls(verdict, host, slash + path)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for template learning.

    A branch with fewer than ``min_urls`` URLs becomes a wildcard, at any depth. A branch with at
    least ``min_labels`` labels is merged if its bad-page rate is within ``max_z`` standard errors
    of its siblings'. ``smoothing`` is the weight of the prior, as a pseudocount of labelled pages.
    """

    min_urls: int = 5
    min_labels: int = 5
    max_z: float = 2.5
    smoothing: float = 4.0


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def is_likely_unwanted(url: Column, html: Column) -> Column:
    """Return a weak label for pages that have no better one.

    True if the URL contains one of ``UNWANTED_WORDS``, or if symbol runs and pipe separators make
    up over 5% of the page. Null if ``html`` is null and the URL has no keyword match.
    """
    has_unwanted_word = F.lower(url).rlike(
        f"(?<![a-z])({'|'.join(UNWANTED_WORDS)})(?![a-z])"
    )
    stripped_length = F.octet_length(F.regexp_replace(html, r"[#*$%&!]{2,}| \| ", ""))
    return has_unwanted_word | (stripped_length < 0.95 * F.octet_length(html))


def learn_templates(
    pages: DataFrame, is_bad: Column, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn a ``template`` for each ``host`` and normalized path (``shape``) in ``url``.

    Each row includes the template's ``n_urls``, ``n_labelled``, ``n_bad`` and ``bad_share`` (the
    smoothed bad-page rate). ``is_bad`` is the page label, or null if unknown. Duplicate rows are
    each counted. Rows are pre-aggregated by shape before the first shuffle, so a hot host or URL
    does not cause skew.
    """
    url = F.col("url")
    keys = [
        extract_host(url).alias("host"),
        _normalize_path(extract_path(url)).alias("shape"),
    ]
    counts = [F.count("*"), F.count(is_bad), F.count_if(is_bad)]
    shapes = pages.groupBy(*keys).agg(*counts).toDF("host", "shape", *_COUNT_COLUMNS)

    def smooth_bad_share(prior: Column | float) -> Column:
        weight = settings.smoothing
        return (F.sum("n_bad") + weight * prior) / (F.sum("n_labelled") + weight)

    initial_columns = {"leaf": _host_path_key("shape"), "template": F.lit("")}
    is_incomplete = F.size(_remaining_segments()) > 0
    with scratch_tables(pages.sparkSession) as store:
        passes = [store(shapes.withColumns(initial_columns))]
        while not (pending := passes[-1].filter(is_incomplete)).isEmpty():
            passes.append(store(_extend_templates_to_next_branch(pending, settings)))
        leaves = union_all(passes).filter(~is_incomplete).drop("leaf")

        totals = passes[0].agg(F.sum("n_labelled"), F.sum("n_bad")).first()
        n_labelled, n_bad = (total or 0 for total in totals)
        global_prior = n_bad / max(n_labelled, 1)
        with_prior = with_group_totals(
            leaves, ["host"], smooth_bad_share(global_prior).alias("prior")
        )
        aggregates = [
            *_sum_counts(),
            smooth_bad_share(F.max("prior")).alias("bad_share"),
        ]
        templates = with_prior.groupBy("host", "template").agg(*aggregates)
        return checkpoint(
            join_null_safe(
                leaves.drop(*_COUNT_COLUMNS), templates, ["host", "template"]
            )
        )


def with_url_verdicts(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    templates: DataFrame,
    max_bad_share: float = 0.6,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share`` from ``url``.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches,
    a URL is blocked when its template's ``bad_share`` exceeds ``max_bad_share``, so URLs with an
    unseen shape are allowed.

    A URL that is null, empty or missing ``://`` has an empty host and path, which form a regular
    template. Duplicate rows get the same verdict, and empty input returns an empty DataFrame.
    """
    url, temp_col = F.col("url"), temp_column_name()
    parsed = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    lookup = templates.select("host", "shape", "template", "bad_share")
    row_bytes = 64 + F.octet_length(F.concat("host", "shape", "template"))
    lookup = broadcast_if_small(lookup, row_bytes).select(F.struct("*").alias(temp_col))
    template = F.col(temp_col)
    rule = _match_longest_rule(F.col("host"), F.col("path"), rules)
    shape = _normalize_path(F.col("path"))
    join_condition = [template["host"] == F.col("host"), template["shape"] == shape]
    template_verdict = F.when(template["bad_share"] > max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    verdict_columns = {
        "rule": rule["rule"],
        "verdict": F.coalesce(rule["verdict"], template_verdict),
        "template": template["template"],
        "bad_share": template["bad_share"],
    }
    return (
        parsed.join(lookup, join_condition, "left")
        .withColumns(verdict_columns)
        .drop(temp_col)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)", group)


def _normalize_path(path: Column) -> Column:
    """Replace identifiers and numbers with placeholders, and drop empty path segments."""
    normalized = F.regexp_replace(
        F.regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return F.regexp_replace(normalized, r"/(?=/|\z)", "")


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest match as a struct of ``rule`` and ``verdict``, or null if there is none.

    The rules are inlined into the query plan.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {invalid_verdicts.pop()}")
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict == ALLOW, r)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        pattern = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        matched_rule = matched_rule.when(
            is_match, F.struct(pattern.alias("rule"), verdict.alias("verdict"))
        )
    return matched_rule


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _host_path_key(path_col: str) -> Column:
    """Hash ``host`` and a path into a key, as they may be too long to repeat for each segment."""
    return F.unhex(F.sha2(F.concat("host", path_col), 256))


def _remaining_segments() -> Column:
    """Return the segments of ``shape`` not yet covered by ``template``."""
    segments = F.split("shape", "/")
    return F.slice(segments, F.size(F.split("template", "/")) + 1, F.size(segments))


def _extend_templates_to_next_branch(
    leaves: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Extend each ``template`` with literal segments or wildcards up to the next branch point.

    Its shapes remain siblings until then, so all those levels can be evaluated in one pass. The
    number of passes therefore depends on a path's branch points rather than its length.
    """
    parent_keys = ["parent"]
    sibling_keys = ["parent", "level"]
    branch_keys = ["parent", "level", "segment"]
    exploded_segments = F.posexplode(_remaining_segments()).alias("level", "segment")
    keyed = leaves.withColumn("parent", _host_path_key("template"))
    segments = keyed.select("leaf", "parent", *_COUNT_COLUMNS, exploded_segments)
    branches = with_group_totals(
        segments.groupBy(*branch_keys).agg(*_sum_counts()),
        sibling_keys,
        *_sum_counts("all_"),
    )
    is_frequent = F.col("n_urls") >= settings.min_urls
    literal_branches = branches.filter(is_frequent & ~_is_similar_to_siblings(settings))
    branch_points = (
        literal_branches.filter("n_urls < all_n_urls")
        .groupBy(*parent_keys)
        .agg(F.min("level").alias("fork"))
    )
    active_segments = join_null_safe(
        segments, branch_points, parent_keys, "left"
    ).filter("fork IS NULL OR level <= fork")
    literal_flags = literal_branches.select(*branch_keys, F.lit(True).alias("literal"))
    flagged = join_null_safe(active_segments, literal_flags, branch_keys, "left")
    segment_name = (
        F.when(F.col("literal"), F.col("segment")).otherwise("*").alias("name")
    )
    segment_names = F.sort_array(F.collect_list(F.struct("level", segment_name)))[
        "name"
    ].alias("names")
    extended = leaves.join(flagged.groupBy("leaf").agg(segment_names), "leaf")
    return extended.withColumn("template", F.concat_ws("/", "template", "names")).drop(
        "names"
    )


def _is_similar_to_siblings(settings: TreeSettings) -> Column:
    """Compare a branch with its siblings by two-proportion z-test; false if labels are too few."""
    n_branch = F.col("n_labelled")
    n_siblings = F.col("all_n_labelled") - F.col("n_labelled")
    pooled_rate = F.col("all_n_bad") / F.col("all_n_labelled")
    rate_diff = (
        F.col("n_bad") / n_branch - (F.col("all_n_bad") - F.col("n_bad")) / n_siblings
    )
    std_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / n_branch + 1 / n_siblings)
    )
    has_enough_labels = F.least(n_branch, n_siblings) >= max(settings.min_labels, 1)
    return F.when(
        has_enough_labels, F.abs(rate_diff) <= settings.max_z * std_error
    ).otherwise(False)
