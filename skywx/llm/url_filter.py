"""URL allowlists and blocklists, matched by hash prefix using built-in Spark functions.

Each URL is expanded into the few lookup keys that a rule could match: a host suffix followed by a path prefix.
The keys are equi-joined to the rules on the first four bytes of their SHA-256 and verified against the full digest,
so the cost per URL does not grow with the number of rules.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.operators.columns import with_pushdown_barrier
from skywx.operators.keyed_joins import skew_join_aggregate
from skywx.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``judge_urls`` from a short list of (verdict, host, path) tuples."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(1).select(
        F.inline(rows.cast("array<struct<verdict:string,host:string,path:string>>"))
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule``, ``verdict`` and ``url`` for each row of ``pages``.

    ``rules`` has ``verdict``, ``host`` and ``path`` and may be of any size. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, with ties going to the
    longer host and then to blocking. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Hosts are compared ignoring ASCII case; paths are compared as is. A URL that is null or lacks ``://`` has an
    empty host and path. Rules without a host or a known verdict are ignored, and a null path is treated as empty.
    Duplicate pages are preserved, other columns are ignored, and empty input yields no rows. ``prefix_bytes`` only
    affects how many candidates have to be verified.
    """
    rule_index = materialize(_build_rule_index(rules, prefix_bytes))
    depths, path_lengths = rule_index.agg(
        F.collect_set("depth"), F.collect_set("path_length")
    ).first()
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed = pages.select(
        "page_id",
        "url",
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    # No rule extends beyond this host suffix and path prefix, so URLs that share them need only one lookup.
    parsed = parsed.withColumns(
        {
            "host_tail": F.substring_index("host", ".", -max(depths, default=0)),
            "path_head": F.substring("path", 1, max(path_lengths, default=0)),
        }
    )
    join_keys = ["host_tail", "path_head"]
    lookup_keys = _expand_lookup_keys(
        parsed.select(*join_keys).distinct(), sorted(depths), sorted(path_lengths)
    )
    candidates = lookup_keys.join(
        rule_index, F.substring("digest", 1, prefix_bytes) == F.col("rule_prefix")
    )
    precedence = F.struct(F.length("rule").alias("length"), "depth", "verdict", "rule")
    verified_match = F.when(F.col("digest") == F.col("rule_digest"), precedence)
    best_matches = candidates.groupBy(*join_keys).agg(
        F.max(verified_match).alias("winner")
    )
    return skew_join_aggregate(parsed, best_matches, join_keys, "left").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
        "url",
    )


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(_lower_ascii(F.col("host")), path)
    digest = _host_path_digest(_lower_ascii(F.col("host")), path)
    valid_rules = rules.where(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return valid_rules.select(
        "verdict",
        rule.alias("rule"),
        digest.alias("rule_digest"),
        F.substring(digest, 1, prefix_bytes).alias("rule_prefix"),
        _count_host_labels(F.col("host")).alias("depth"),
        F.length(path).alias("path_length"),
    ).distinct()


def _expand_lookup_keys(
    url_parts: DataFrame, depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Return one row, with its digest, per host suffix and path prefix whose depth and length occur in the rules."""

    def explode_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.explode(
            F.filter(F.lit(sizes).cast("array<int>"), lambda size: size <= max_size)
        )

    suffixes = url_parts.withColumn(
        "labels", explode_sizes(depths, _count_host_labels(F.col("host_tail")))
    )
    prefixes = suffixes.withColumn(
        "characters", explode_sizes(path_lengths, F.length("path_head"))
    )
    suffix = F.expr("substring_index(host_tail, '.', -labels)")
    return with_pushdown_barrier(
        prefixes, digest=_host_path_digest(suffix, F.left("path_head", "characters"))
    )


def _host_path_digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 digest of host and path, delimited by ``?`` because it cannot occur in either."""
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _count_host_labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
