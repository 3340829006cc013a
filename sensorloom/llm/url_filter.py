"""Filter URLs against an arbitrarily large list of patterns, using only DataFrame functions.

Each rule is indexed by its literal token that is least frequent among the URLs. URLs are joined to this index
on their tokens, so regular expressions are evaluated only for the resulting candidate rules.

A pattern is matched against the concatenated host, path and query. In a pattern:

- a leading ``||`` matches the start of the host or of one of its labels,
- ``*`` matches any sequence of characters,
- ``^`` matches one character that is not an ASCII letter or digit, or the start or end of the string.

Everything else is literal. Host matching is case-insensitive; path matching is case-sensitive.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.sql import named
from sensorloom.llm.frames import (
    Materialiser,
    temp_column_name,
    lower_ascii,
    materialise,
    workspace,
)
from sensorloom.operators.skew import Lookup

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Sentinel token added to every URL. Rules without a complete literal token are indexed under it.
_ANY_URL = ""


class UrlRule(NamedTuple):
    """A URL filter rule. Precedence is highest priority, then longest pattern, then ``block`` over ``allow``."""

    pattern: str
    verdict: str = "block"
    priority: int = 0


# Gambling, adult and piracy sites, and boilerplate pages with no original text.
BLOCKLIST_RULES = tuple(
    map(
        UrlRule,
        "^casino^ ^poker^ ^betting^ ^porn^ ^xxx^ ^escort^ ^warez^ /login^ /cart^ /wp-admin/ ||ads.".split(),
    )
)


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Build a rule for a path prefix on a host and its subdomains. It overrides default-priority rules."""
    return UrlRule(f"||{host}{path}", verdict, priority=1)


def create_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Create a DataFrame from a small list of rules. Prefer reading large lists from files."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<pattern: string, verdict: string, priority: int>>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(typed_array))


def url_parts(url_column: str) -> list[Column]:
    """Extract the host, path and query. All are empty if the URL is null or lacks ``://``."""
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return [lower_ascii(host), path, query]


def compile_rules(rules: DataFrame) -> DataFrame:
    """Return the distinct valid rules, each with its ``regex`` and the complete ``tokens`` a match must contain."""
    pattern = F.col("pattern")
    is_anchored = pattern.startswith("||")
    body = F.when(is_anchored, F.substring(pattern, 3, F.length(pattern))).otherwise(
        pattern
    )
    host = F.when(is_anchored, F.regexp_extract(body, r"^[^/?*^]*", 0)).otherwise("")
    body = F.concat(
        lower_ascii(host), F.substring(body, F.length(host) + 1, F.length(body))
    )
    valid = rules.filter("pattern <> '' AND verdict IN ('allow', 'block')")
    valid = valid.select(
        "pattern",
        "verdict",
        *named(priority="coalesce(priority, 0)"),
        body.alias("body"),
    ).distinct()

    regex = F.regexp_replace("body", r"[\p{Punct}&&[^*^]]", r"\\$0")
    regex = F.replace(
        F.replace(regex, F.lit("*"), F.lit(".*")),
        F.lit("^"),
        F.lit(r"(?:\P{Alnum}|\A|\z)"),
    )
    regex = F.concat(
        F.lit("(?s)"), F.when(is_anchored, r"\A(?:[^/?]*\.)?").otherwise(""), regex
    )
    # Skip tokens next to a wildcard or an unanchored end, as they may be part of a longer token in the URL.
    padded_body = F.concat(F.when(is_anchored, ".").otherwise("*"), "body", F.lit("*"))
    tokens = F.regexp_extract_all(
        padded_body, F.lit(r"(?<![\p{Alnum}*])\p{Alnum}++(?!\*)"), 0
    )
    return valid.withColumns({"regex": regex, "tokens": tokens}).drop("body")


def _index(rules: DataFrame, url_tokens: DataFrame, store: Materialiser) -> DataFrame:
    """Index each rule by its rarest token, dropping rules that require a token found in no URL."""
    rule_tokens = rules.withColumn(
        "token", F.explode(F.array_append("tokens", _ANY_URL))
    ).drop("tokens")
    with_counts = rule_tokens.join(url_tokens.groupBy("token").count(), "token", "left")
    rarest_expr = (
        "min(struct(coalesce(count, 0) AS urls, -length(token) AS shortness, token))"
    )
    indexed = with_counts.groupBy("pattern", "verdict", "priority", "regex").agg(
        *named(rarest=rarest_expr)
    )
    return store(
        indexed.filter("rarest.urls > 0")
        .withColumn("token", F.col("rarest.token"))
        .drop("rarest")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``pattern`` and its ``verdict``, overwriting them if present.

    ``rules`` has the columns of ``UrlRule``. Rules with a null or empty pattern or an unknown verdict are
    ignored, a null priority is treated as 0, and duplicate rules are dropped. If no rule matches, the pattern is
    null and the verdict is ``default``. A URL that is null or lacks ``://`` has an empty host and path. URLs are
    never truncated. Each distinct URL is evaluated once and all input rows are kept. Empty input gives empty output.
    """
    host, path, query = url_parts(url_column)
    target = F.concat(host, path, query)
    tokens = F.array_append(
        F.array_distinct(F.regexp_extract_all("target", F.lit(r"\p{Alnum}+"), 0)),
        _ANY_URL,
    )
    join_key = temp_column_name()
    match_column = temp_column_name()
    with workspace(pages.sparkSession, "url-filter") as store:
        url_tokens = store(pages.select(target.alias("target")).distinct()).withColumn(
            "token", F.explode(tokens)
        )
        candidates = Lookup(_index(compile_rules(rules), url_tokens, store)).join(
            url_tokens, ["token"], "inner"
        )
        best_rule = F.expr(
            "max(struct(priority, length(pattern) AS length, verdict, pattern))"
        )
        matches = materialise(
            candidates.filter("regexp_like(target, regex)")
            .groupBy("target")
            .agg(best_rule)
            .toDF(join_key, match_column)
        )
    joined = Lookup(matches).join(pages.withColumn(join_key, target), [join_key])
    verdict = F.coalesce(F.col(match_column)["verdict"], F.lit(default))
    columns = {
        "host": host,
        "path": path,
        "pattern": F.col(match_column)["pattern"],
        "verdict": verdict,
    }
    return joined.withColumns(columns).drop(join_key, match_column)
