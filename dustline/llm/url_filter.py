"""URL allowlist and blocklist rules, propagated to aliases of the same page.

Redirects and canonical links group URLs into connected components. A URL that matches a rule gets
that rule's verdict. An unmatched URL is blocked if its component contains a blocked URL and no explicitly
allowed one. Everything is a DataFrame expression, and the HTML is read once and never shuffled.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    split,
)

from dustline.functions.sql import pushdown_barrier, exprs
from dustline.llm import urls
from dustline.operators.components import connected_components
from dustline.operators.joins import (
    materialize_lookup,
    prepare_lookup,
    disable_broadcast,
)
from dustline.session import checkpoint_dataframe
from dustline.sources.tables import create_small_table

ALLOW, BLOCK = "allow", "block"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """``host``, ``path`` and ``verdict`` from pairs such as ``("block", "example.com/en/")``."""
    rows = []
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must allow or block, not {verdict!r}")
        host, slash, path = rule.partition("/")
        rows.append((host, slash + path, verdict))
    return create_small_table(spark, rows, "host string, path string, verdict string")


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule`` for every page.

    A row of ``rules`` (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain by path
    prefix. The longest rule wins; ties prefer allow, then the last rule in code point order.
    A null rule path is treated as empty, and rules with other nulls are ignored. If no rule matches,
    ``alias_rule`` holds the rule inherited from an alias. If there is none, as for a null URL, the
    verdict defaults to allow. ``redirects`` (``url``, ``location``) adds HTTP redirects to the links in ``html``.
    """
    page_links = checkpoint_dataframe(
        pages.select(
            "page_id", "url", urls.extract_alias_links(col("html")).alias("links")
        )
    )
    links = page_links.select("url", explode("links").alias("location"))
    if redirects is not None:
        links = links.union(redirects.select("url", "location"))
    resolved_links = links.select(
        "url", pushdown_barrier(target=urls.resolve_url(col("location"), col("url")))
    )
    edges = checkpoint_dataframe(
        resolved_links.select(
            "url", urls.remove_dot_segments(col("target")).alias("target")
        )
    )

    # Evaluate link targets too, so a redirect to a blocked site counts even if that site was never crawled.
    all_urls = (
        page_links.select("url")
        .union(edges.select(explode(array("url", "target"))))
        .distinct()
    )
    normalized_edges = edges.select(
        pushdown_barrier(
            a=urls.normalize_url(col("url")), b=urls.normalize_url(col("target"))
        )
    )
    components = connected_components(normalized_edges).withColumnRenamed(
        "node", "address"
    )
    members = checkpoint_dataframe(
        _with_best_rule(all_urls.filter("url IS NOT NULL"), rules)
        .withColumn(
            "address", coalesce(urls.normalize_url(col("url")), concat(lit("/"), "url"))
        )
        .join(disable_broadcast(components), "address", "left")
        .selectExpr("url", "best", "coalesce(component, address) AS component")
    )
    highest_priority_rule = expr(
        "max(struct(best.allows, best.length, best.rule)) AS shared"
    )
    component_rules = (
        members.filter("best IS NOT NULL")
        .groupBy("component")
        .agg(highest_priority_rule)
    )
    url_matches = members.join(prepare_lookup(component_rules), "component").drop(
        "component"
    )
    return page_links.join(disable_broadcast(url_matches), "url", "left").select(
        "page_id",
        "url",
        urls.extract_host(col("url")).alias("host"),
        urls.extract_path(col("url")).alias("path"),
        *exprs(
            "best.rule",
            f"IF(coalesce(best.allows, shared.allows, true), '{ALLOW}', '{BLOCK}') AS verdict",
            "IF(best IS NULL, shared.rule, NULL) AS alias_rule",
        ),
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return the pages that ``evaluate_url_rules`` allows."""
    blocked = (
        evaluate_url_rules(pages, rules, redirects)
        .filter(col("verdict") == BLOCK)
        .select("url")
        .distinct()
    )
    blocked = materialize_lookup(blocked).alias("blocked")
    return pages.alias("page").join(
        blocked, expr("page.url = blocked.url"), "left_anti"
    )


def _with_best_rule(distinct_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each URL's best matching rule. Joining on host suffix keeps the per-URL cost flat for millions of rules."""
    valid_rules = (
        rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
        .select(
            urls.ascii_lower(col("host")).alias("domain"),
            *exprs("coalesce(path, '') AS prefix", "verdict"),
        )
        .distinct()
        .selectExpr("*", "domain || prefix AS rule", f"verdict = '{ALLOW}' AS allows")
        .selectExpr(
            "domain", "prefix", "struct(length(rule) AS length, allows, rule) AS fit"
        )
    )
    url_parts = pushdown_barrier(
        labels=split(urls.extract_host(col("url")), r"\."),
        path=urls.extract_path(col("url")),
    )
    suffixes = "explode(transform(labels, (label, i) -> array_join(slice(labels, i + 1, size(labels)), '.'))) AS suffix"
    return (
        distinct_urls.select("url", url_parts)
        .selectExpr("url", "path", suffixes)
        .join(
            materialize_lookup(valid_rules),
            expr("suffix = domain AND startswith(path, prefix)"),
            "left",
        )
        .groupBy("url")
        .agg(F.max("fit").alias("best"))
    )
