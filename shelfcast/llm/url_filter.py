"""URL filtering against allowlists and blocklists of any size.

A rule consists of a host and a path prefix, and matches that host and all its subdomains. Rules are
stored in a ``digest_array``, along with the distinct rule path lengths for each host. Classifying a
URL takes two lookups: one for its host and parent domains, then one for only the path prefixes with
a length used by those domains' rules. Pages are never shuffled or sent to Python workers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.arrays import evaluate_once
from shelfcast.llm.digest_array import (
    SHARD_BYTES,
    DigestArray,
    open_digest_array,
    write_digest_array,
)
from shelfcast.llm.rows import spare_name
from shelfcast.llm.text import ascii_lower, null_to_empty, strip
from shelfcast.operators.frames import union_by_name

VERDICTS = ("allow", "block")

# Hosts cannot contain these characters, so the per-host keys and the max label count key never collide with rules.
_HOST_MARK, _DEPTH_ENTRY = "?", "#"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Return the ASCII-lowercased ``host`` after the first ``://`` and the ``path`` without query or fragment.

    Both are empty strings if the URL is null or has no ``://``.
    """
    return ascii_lower(
        F.regexp_extract(null_to_empty(url), _URL_PATTERN, 1)
    ), F.regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def read_rule_lists(
    spark: SparkSession, paths: str | Sequence[str], verdict: str = "block"
) -> DataFrame:
    """Read rules from text files with one domain and optional path per line. ``#`` starts a comment."""
    entry = F.regexp_replace(strip(F.substring_index("value", "#", 1)), r"^\w+://", "")
    host, path = split_url(F.concat(F.lit("://"), entry))
    return spark.read.text(paths).select(
        host.alias("host"), path.alias("path"), F.lit(verdict).alias("verdict")
    )


def build_url_index(
    rules_df: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES
) -> DigestArray:
    """Index ``host, path, verdict`` rows in ``folder``. The index can be reopened with ``open_digest_array``.

    A null or empty path matches every URL on the host; other paths get a leading slash if they lack
    one. Rules without a host or a verdict are ignored. For duplicate rules, block takes precedence
    over allow. Any other verdict fails the build.
    """
    path = null_to_empty("path")
    verdict = F.col("verdict")
    invalid_verdict_error = F.raise_error(
        F.concat(F.lit("A rule's verdict must be allow or block, not "), verdict)
    )
    rules_df = rules_df.filter(
        F.col("host").rlike(r"\A[^/?#]+\z") & verdict.isNotNull()
    ).select(
        ascii_lower(F.col("host")).alias("host"),
        F.when((path == "") | path.startswith("/"), path)
        .otherwise(F.concat(F.lit("/"), path))
        .alias("path"),
        F.when(verdict.isin(*VERDICTS), (verdict == "block").cast("int"))
        .otherwise(invalid_verdict_error)
        .alias("blocks"),
    )
    entry_dfs = [
        rules_df.groupBy(F.concat("host", "path")).agg(F.array(F.max("blocks"))),
        rules_df.groupBy(F.concat(F.lit(_HOST_MARK), "host")).agg(
            F.collect_set(F.length("path"))
        ),
        rules_df.agg(
            F.lit(_DEPTH_ENTRY),
            F.array(F.coalesce(F.max(_count_host_labels(F.col("host"))), F.lit(1))),
        ),
    ]
    write_digest_array(
        union_by_name(df.toDF("text", "values") for df in entry_dfs),
        folder,
        shard_bytes,
    )
    return open_digest_array(rules_df.sparkSession, folder)


def _count_host_labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def classify_urls(
    pages_df: DataFrame,
    index: DigestArray,
    into: str = "url_filter",
    url_col: str = "url",
    default: str = "allow",
    bare_hosts: bool = False,
) -> DataFrame:
    """Add a ``host, path, rule, verdict`` struct column named ``into``, using an index from ``build_url_index``.

    The longest matching rule (host plus path) applies, with ties broken by the longer host. If no rule
    matches, ``rule`` is null and the verdict is ``default``. With ``bare_hosts``, user info, the port
    and a trailing dot are stripped from the host first, so that they cannot be used to bypass a rule.

    Rows are classified independently and all are retained, including duplicates; empty input gives empty
    output. A null or malformed URL has an empty host and path and matches no rule. Long URLs are not
    truncated. An existing column named ``into`` is overwritten; other columns are preserved.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}, not {default!r}.")
    max_labels = (
        pages_df.sparkSession.range(1)
        .select(index.get_all(F.lit([_DEPTH_ENTRY]))[0][0])
        .collect()[0][0]
    )
    host, path = split_url(url_col)
    if bare_hosts:
        host = F.regexp_replace(
            F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
        )
    temp_cols = [
        spare_name(prefix)
        for prefix in ("site", "domains", "lengths", "rules", "verdicts")
    ]
    parsed_url, domains, lengths, candidate_rules, verdicts = map(F.col, temp_cols)

    def build_candidate_rules(domain: Column, path_lengths: Column) -> Column:
        prefix_lengths = F.filter(
            path_lengths, lambda length: length <= F.length(parsed_url.path)
        )
        return F.transform(
            prefix_lengths,
            lambda length: F.concat(domain, F.left(parsed_url.path, length)),
        )

    def rank_match(rule: Column, position: Column) -> Column:
        verdict = F.when(verdicts[position][0] == 1, "block").otherwise("allow")
        ranked_match = F.struct(
            F.length(rule), position, rule.alias("rule"), verdict.alias("verdict")
        )
        return F.when(verdicts[position].isNotNull(), ranked_match)

    depths = F.sequence(
        F.lit(1), F.least(_count_host_labels(parsed_url.host), F.lit(max_labels))
    )
    temp_exprs = [
        evaluate_once(F.struct(host.alias("host"), path.alias("path"))),
        evaluate_once(
            F.transform(
                depths,
                lambda depth: F.call_function(
                    "substring_index", parsed_url.host, F.lit("."), -depth
                ),
            )
        ),
        index.get_all(
            F.transform(domains, lambda domain: F.concat(F.lit(_HOST_MARK), domain))
        ),
        evaluate_once(
            F.flatten(
                F.array_compact(F.zip_with(domains, lengths, build_candidate_rules))
            )
        ),
        index.get_all(candidate_rules),
    ]
    for name, expr in zip(temp_cols, temp_exprs, strict=True):
        pages_df = pages_df.withColumn(name, expr)
    best_match = F.array_max(F.transform(candidate_rules, rank_match))
    result = parsed_url.withField("rule", best_match.rule).withField(
        "verdict", F.coalesce(best_match.verdict, F.lit(default))
    )
    return pages_df.withColumn(into, result).drop(*temp_cols)


def drop_blocked(
    pages_df: DataFrame,
    index: DigestArray,
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows with ``bare_hosts=True``, preserving the input schema."""
    result_col = spare_name("url_filter")
    classified_df = classify_urls(
        pages_df, index, result_col, url_col, default, bare_hosts=True
    )
    return classified_df.filter(F.col(result_col).verdict == "allow").drop(result_col)
