"""URL allow/block filtering that follows redirects and canonical links, using only DataFrame operations.

URLs connected by a redirect or a canonical link are treated as one resource. Each connected
component of those edges is an alias group, and a rule that matches any member also applies to
members with no rule of their own. Computing the components shuffles only URLs, never pages.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.expressions import let
from feedmart.llm.frames import distill, join_fields, store, sanitize_text
from feedmart.llm.urls import (
    address_of,
    extract_alias_references,
    extract_host,
    extract_path,
    resolve_url,
)
from feedmart.operators.components import connected_components
from feedmart.operators.joins import salted_join

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rule table for `evaluate_urls` from a small number of (action, host, path) tuples."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(0, 1, 1, 1).select(
        F.inline(
            rule_structs.cast("array<struct<action:string,host:string,path:string>>")
        )
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `alias_rule` to every row of `pages` (`url`, `html`).

    `rules` has the columns `action` ("allow" or "block"), `host` and `path`, and can be any size. A
    rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest match wins, and ties go to "allow". `redirects` (`url`, `target`) optionally adds edges
    observed during the crawl.

    A page's own `rule` always takes precedence. Otherwise the rules of its aliases apply, with an
    explicit allow overriding any block, and `alias_rule` holds the rule that was applied. If no
    rule matches, the page is allowed.

    A null URL, or one without `://`, has an empty host and path, no aliases, and is allowed. Null
    or empty HTML has no links, and long HTML is not truncated. Pages with the same URL get the
    same result. Rules containing a null are ignored, and empty input produces empty output.
    """
    verdicts = distill(
        pages.sparkSession, lambda: _resolve_url_actions(pages, rules, redirects)
    )
    return join_fields(pages, sanitize_text("url"), verdicts)


def _resolve_url_actions(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None
) -> DataFrame:
    page_targets = store(
        pages.select(
            sanitize_text("url").alias("url"),
            extract_alias_references(sanitize_text("html")).alias("targets"),
        )
    )
    links = page_targets.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    normalized_target = let(resolve_url(F.col("url"), F.col("target")), address_of)
    edges = store(
        links.select(
            address_of(F.col("url")).alias("url"), normalized_target.alias("target")
        )
    ).dropna()

    # Match rules against normalised URLs too, so they also cover variants with a port or userinfo,
    # and pages that point to a blocked URL that was never crawled.
    crawled_urls = page_targets.select(
        F.explode(F.array("url", address_of(F.col("url")))).alias("url")
    )
    urls = (
        crawled_urls.unionByName(
            edges.select(F.explode(F.array("url", "target")).alias("url"))
        )
        .dropna()
        .distinct()
    )
    urls = store(
        urls.withColumns(
            {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
        )
    )
    components = connected_components(edges, "url", "target")
    component_members = store(
        urls.join(_match_best_rules(urls, rules), "url", "left")
        .withColumn("node", F.coalesce(address_of(F.col("url")), "url"))
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )

    precedence = F.struct((F.col("action") != ALLOW).alias("blocks"), "rule", "action")
    component_rules = (
        component_members.filter(F.col("rule").isNotNull())
        .groupBy("component")
        .agg(F.min(precedence).alias("shared"))
    )
    return salted_join(
        component_members, component_rules, ["component"], ["url"], "left"
    ).select(
        F.col("url").alias("key"),
        "host",
        "path",
        "rule",
        F.coalesce("action", "shared.action", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("shared.rule")).alias("alias_rule"),
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` and its `action` for each matched `url`, using an equi-join on host suffixes."""
    rules = rules.select(
        "action", F.lower("host").alias("suffix"), F.col("path").alias("prefix")
    ).dropna()
    max_host_labels = rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    suffixes = F.array_distinct(
        F.array(
            *(F.substring_index("host", ".", -n) for n in range(1, max_host_labels + 1))
        )
    )
    matches = (
        urls.withColumn("suffix", F.explode(suffixes))
        .join(rules, "suffix")
        .filter(F.startswith("path", "prefix"))
    )

    rule = F.concat("suffix", "prefix")
    precedence = F.struct(
        -F.length(rule), F.col("action") != ALLOW, rule.alias("rule"), "action"
    )
    return (
        matches.groupBy("url")
        .agg(F.min(precedence).alias("best"))
        .select("url", "best.rule", "best.action")
    )
