"""Allow and block lists for URLs, matched through hashed host-suffix and path-prefix expressions.

Each URL is expanded into the expressions that could match a rule. These are joined to the rules on
the first four bytes of their SHA-256, each match is verified against the full digest, and the most
specific verified rule applies. The cost scales with the number of URLs, not URLs times rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    char_length,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    flatten,
    left,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
    startswith,
    struct,
    substring,
    transform,
)

from loanbook.llm.documents import let, lower_ascii
from loanbook.llm.steps import lookup_join, stored
from loanbook.scaling.joins import null_safe_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PREFIX_HEX_DIGITS = 8
_PAGE_COLUMNS = ["page_id", "host", "path"]


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Assign each of the ``pages`` (``page_id``, ``url``) the verdict of its longest matching rule.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and
    all subdomains if the URL's path starts with the rule's path. Ties on length go to the longer
    host, then to block. Returns one row per input row: ``page_id``, ``host`` (A-Z lower-cased),
    ``path``, ``rule`` (host and path; null if unmatched) and ``verdict`` (``default`` if unmatched).

    A null URL, or one without ``://``, has an empty host and path and matches no rule. The number
    of expressions per URL is bounded by the rules' distinct host depths and path lengths, however
    long the URL is. Ids may be null, and duplicate rows get the same result. A rule with no host or
    an unknown verdict is ignored, and one with a null path matches every path. Other columns are
    ignored, and empty input gives an empty result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    rules = stored(_hash_rules(rules))
    host_depths, path_lengths = rules.agg(
        collect_set("depth"), collect_set("path_length")
    ).first()
    url = coalesce(col("url").cast("string"), lit(""))
    parsed_urls = pages.select(
        "page_id",
        lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    expressions = parsed_urls.withColumn(
        "digest", explode(_expression_digests(host_depths, path_lengths))
    )
    expressions = expressions.withColumn("prefix", _digest_prefix("digest"))
    rule_bytes = octet_length(concat("rule", "rule_digest"))
    precedence = struct(char_length("rule"), -col("path_length"), "verdict", "rule")
    best_matches = (
        lookup_join(expressions, rules, "prefix", rule_bytes, spread_by=_PAGE_COLUMNS)
        # Avoid an equality, which the planner would turn into a second, much longer join key.
        .filter(startswith("digest", "rule_digest"))
        .groupBy(*_PAGE_COLUMNS)
        .agg(F.max(precedence).alias("winner"))
    )
    return null_safe_join(parsed_urls, best_matches, _PAGE_COLUMNS, "left").select(
        *_PAGE_COLUMNS,
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    host = lower_ascii("host")
    path = coalesce("path", lit(""))
    return (
        rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .select(
            concat(host, path).alias("rule"),
            "verdict",
            size(split(host, r"\.")).alias("depth"),
            char_length(path).alias("path_length"),
            _digest(host, path).alias("rule_digest"),
        )
        .distinct()
        .withColumn("prefix", _digest_prefix("rule_digest"))
    )


def _expression_digests(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Hash every combination of host suffix and path prefix.

    Suffixes have ``host_depths`` labels and prefixes have ``path_lengths`` characters.
    """
    host_depths, path_lengths = (
        lit(sorted(values)).cast("array<int>") for values in (host_depths, path_lengths)
    )
    suffixes = transform(
        host_depths,
        lambda n: call_function("substring_index", col("host"), lit("."), -n),
    )
    prefixes = array_distinct(transform(path_lengths, lambda n: left("path", n)))

    def hash_combinations(paths: Column) -> Column:
        hosts = array_distinct(suffixes)
        return transform(
            hosts, lambda host: transform(paths, lambda path: _digest(host, path))
        )

    return flatten(let(prefixes, hash_combinations))


def _digest(host: Column, path: Column) -> Column:
    # "#" is a safe separator because it cannot appear in a URL's host or path.
    return sha2(concat_ws("#", host, path), 256)


def _digest_prefix(digest_col: str) -> Column:
    return conv(substring(digest_col, 1, _PREFIX_HEX_DIGITS), 16, 10).cast("long")
