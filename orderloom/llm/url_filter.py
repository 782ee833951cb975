"""URL allow and block rules, with blocks propagated through redirects and canonical links.

URLs linked by a redirect or a canonical link are aliases of the same page. Aliases form connected
components, and a block on any member propagates to the members that match no rule. An explicit
allow overrides an inherited block but does not propagate: any page can declare an allowed URL as
canonical, and doing so must not unblock that page or any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.llm.rows import nest_columns, column, unnest_columns
from orderloom.operators.components import connected_components
from orderloom.operators.skew import join_dimension
from orderloom.sources.files import Written
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_CANONICAL_LINK_PATTERN = (
    r"""(?i)<link\s(?=[^<>]*\brel\s*=\s*["']?canonical\b)([^<>]*)>"""
)
_META_REFRESH_PATTERN = (
    r"""(?i)<meta\s(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)([^<>]*)>"""
)
_HREF_PATTERN = r"""(?i)(?:^|\s)href\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_URL_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?\s*([^"'\s]+)"""
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of ``(verdict, host, path)`` rules. Prefer files for large rule sets."""
    schema = StructType.fromDDL("verdict string, host string, path string")
    return create_literal_df(spark, schema, list(rules))


def extract_host(url: Column) -> Column:
    """Return the text between the first ``://`` and the path, lowercasing A-Z; empty if absent."""
    return F.translate(_extract_url_part(url, 1), _UPPER, _LOWER)


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def extract_url_aliases(
    pages_df: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Extract the ``source`` and ``target`` of each canonical link and meta refresh redirect.

    Relative targets are resolved. Tags inside comments and scripts are ignored.
    """
    html = column(html_column)
    markup = F.regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")
    candidates_df = pages_df.filter(html.rlike("(?i)canonical|refresh")).select(
        column(url_column).alias("source"), markup.alias("markup")
    )

    def extract_targets(tag_pattern: str, attribute_pattern: str) -> Column:
        tags = F.regexp_extract_all("markup", F.lit(tag_pattern), 1)
        return F.transform(
            tags, lambda tag: F.regexp_extract(tag, attribute_pattern, 1)
        )

    targets = F.concat(
        extract_targets(_CANONICAL_LINK_PATTERN, _HREF_PATTERN),
        extract_targets(_META_REFRESH_PATTERN, _REFRESH_URL_PATTERN),
    )
    links_df = candidates_df.select(
        "source", F.explode(targets).alias("target")
    ).filter("target != ''")
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    return links_df.select(
        "source", _resolve_url(F.col("source"), target).alias("target")
    )


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    aliases_df: DataFrame,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_as`` to each page.

    ``rules_df`` has ``verdict``, ``host`` and ``path``. A rule matches its host and subdomains when
    its path is a prefix of the page's path. The longest matching rule wins, and allow wins ties.
    A page with no matching rule is blocked if any of its aliases is; ``blocked_as`` then holds the
    lexicographically smallest explicitly blocked alias. All other pages are allowed.

    ``aliases_df`` has ``source`` and ``target`` URLs, which need not appear in ``pages_df`` and may
    form cycles. URL comparison ignores scheme and fragment. A null URL, or one without ``://``, has
    an empty host and path, no rule and no alias. Rules without a host or known verdict are ignored.
    """
    rules_df = _normalize_rules(rules_df)
    edges_df = aliases_df.select(
        _normalize_url(column("source")), _normalize_url(column("target"))
    ).toDF("a", "b")
    components_df = connected_components(edges_df.dropna())
    members_df = components_df.union(components_df.select("root", "root").distinct())
    members_df = materialize(
        _with_best_rule(members_df, F.concat(F.lit("://"), "node"), rules_df)
    ).rows
    verdict = F.col("best.verdict")
    blocked_df = members_df.filter(verdict == BLOCK)
    blocked_components_df = blocked_df.groupBy("root").agg(
        F.min("node").alias("blocked_as")
    )
    propagated_df = join_dimension(
        members_df.filter(verdict.isNull()),
        materialize(blocked_components_df).rows,
        ["root"],
    )
    inherited_blocks_df = materialize(propagated_df.select("node", "blocked_as")).rows

    url = column(url_column).cast("string")
    pages_with_rules_df = _with_best_rule(
        nest_columns(pages_df, url=url, node=_normalize_url(url)),
        F.col("url"),
        rules_df,
    )
    inherited_verdict = F.when(F.col("blocked_as").isNotNull(), BLOCK)
    return unnest_columns(
        join_dimension(pages_with_rules_df, inherited_blocks_df, ["node"], "left"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("best.rule"),
        verdict=F.coalesce(verdict, inherited_verdict, F.lit(ALLOW)),
        blocked_as=F.col("blocked_as"),
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def _normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment and lowercase the host. Return null if there is no host."""
    return F.when(
        _extract_url_part(url, 1) != "",
        F.concat(
            extract_host(url), _extract_url_part(url, 2), _extract_url_part(url, 3)
        ),
    )


def _resolve_url(base_url: Column, target: Column) -> Column:
    """Resolve a link to an absolute URL. Return null for unsupported links such as ``mailto:``."""
    origin = F.concat(F.lit("http://"), _extract_url_part(base_url, 1))
    base_dir = F.concat(
        F.regexp_replace(extract_path(base_url), r"/[^/]*\z", ""), F.lit("/")
    )
    root_relative_url = F.when(target.startswith("/"), target).otherwise(
        F.concat(base_dir, target)
    )
    return (
        F.when(
            target.rlike(r"^[A-Za-z][\w+.-]*:"), F.when(target.contains("://"), target)
        )
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("#"), base_url)
        .when(target.startswith("?"), F.concat(origin, extract_path(base_url), target))
        .otherwise(F.concat(origin, _remove_dot_segments(root_relative_url)))
    )


def _remove_dot_segments(root_relative_url: Column) -> Column:
    """Resolve ``.`` and ``..`` path segments without going above the root. Preserve the query."""
    path = F.regexp_replace(
        F.regexp_extract(root_relative_url, r"^/([^?#]*)", 1), r"(^|/)\.\.?\z", "$0/"
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    query = F.regexp_extract(root_relative_url, r"[?#].*", 0)
    return F.concat(F.aggregate(F.split(path, "/"), F.lit(""), apply_segment), query)


def _normalize_rules(rules_df: DataFrame) -> Written:
    """Materialize one rule per domain and prefix, recording max label count and prefix length."""
    host = F.translate(column("host"), _UPPER, _LOWER)
    path = F.coalesce(column("path"), F.lit(""))
    valid_df = rules_df.filter((host != "") & column("verdict").isin(ALLOW, BLOCK))
    # Fields are ordered by precedence, so the maximum matching struct is the winning rule.
    rule = F.struct(
        F.length(F.concat(host, path)).alias("length"),
        (column("verdict") == ALLOW).alias("allows"),
        F.concat(host, path).alias("rule"),
        column("verdict").alias("verdict"),
    )
    deduplicated_df = valid_df.groupBy(host.alias("domain"), path.alias("prefix")).agg(
        F.max(rule).alias("rule")
    )
    return materialize(
        deduplicated_df,
        labels=F.max(_count_host_labels("domain")),
        longest=F.max(F.length("prefix")),
    )


def _with_best_rule(df: DataFrame, url: Column, rules: Written) -> DataFrame:
    """Add ``host``, ``path`` and the ``best`` matching rule.

    Rules are looked up once per distinct host and truncated path, using equi-joins on each domain
    suffix of the host and on the path prefix of each length used by that domain's rules.
    """
    max_labels, max_prefix_length = (
        rules.measures[name] or 1 for name in ("labels", "longest")
    )
    url_parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "stem": extract_path(url).substr(1, max_prefix_length),
    }
    parsed_df = df.withColumns(url_parts)
    join_keys = ["host", "stem"]
    depths = F.sequence(
        F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels))
    )
    domains = F.transform(
        depths,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    domains_df = (
        parsed_df.select(join_keys).distinct().withColumn("domain", F.explode(domains))
    )
    prefix_lengths_df = rules.rows.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    prefixes = F.transform(
        "lengths", lambda length: F.col("stem").substr(F.lit(1), length)
    )
    candidates_df = join_dimension(domains_df, prefix_lengths_df, ["domain"]).select(
        *join_keys, "domain", F.explode(F.array_distinct(prefixes)).alias("prefix")
    )
    matched_df = join_dimension(candidates_df, rules.rows, ["domain", "prefix"])
    best_rules = materialize(
        matched_df.groupBy(join_keys).agg(F.max("rule").alias("best"))
    )
    return join_dimension(parsed_df, best_rules.rows, join_keys, "left").drop("stem")


def _count_host_labels(host_column: str) -> Column:
    return F.size(F.split(host_column, r"\."))
