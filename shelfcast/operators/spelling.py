"""Spelling suggestions for names within edit distance 1 of a more frequent name.

Each name is expanded into patterns with a wildcard for one optional character, which either replaces a
character or is inserted at any position. Two names are within one edit if and only if they share a
pattern. All names with the same pattern therefore match each other, and only the most frequent one is
needed. This avoids pairwise comparisons, however many names are similar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import all_not_null
from shelfcast.operators.frames import lookup, union_by_name
from shelfcast.scratch import checkpoint


def normalize_name(name: Column | str) -> Column:
    """Truncate the name at its first opening parenthesis, then trim and lowercase it. Accents are preserved."""
    return F.lower(F.trim(F.substring_index(name, "(", 1)))


def _explode_wildcard_patterns(names: DataFrame) -> DataFrame:
    """Explode each normalized name (``plain``) into patterns: the wildcard position (``place``) and a hash of the ``rest``."""
    normalized = F.col("plain")
    position = F.col("place")
    char_deleted = F.concat(
        F.left(normalized, position), F.substr(normalized, position + 2)
    )
    with_positions = names.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.length(normalized)))
    )
    return with_positions.withColumn(
        "rest",
        F.explode(F.array(F.unhex(F.md5(normalized)), F.unhex(F.md5(char_deleted)))),
    )


def suggest_spellings(names: DataFrame, column: str, frequency: Column) -> DataFrame:
    """Add ``suggested_<column>`` and ``edits`` to distinct names.

    The suggestion is the most frequent name whose normalized form is within one inserted, deleted or
    replaced code point, provided it is more frequent than the name itself; ties are broken by code point
    order. ``edits`` is 0 if the normalized forms are equal. Both columns are null if there is no
    suggestion, e.g. when the normalized form is empty. Suggestions are not applied transitively.
    """
    rank = F.struct(
        (-frequency).alias("rarity"),
        F.col(column).alias("name"),
        normalize_name(column).alias("plain"),
    )
    ranked = checkpoint(
        names.withColumns({"rank": rank, "plain": normalize_name(column)}), "names"
    )
    patterns = _explode_wildcard_patterns(
        ranked.filter(F.col("plain") != "")
        .groupBy("plain")
        .agg(F.min("rank").alias("rank"))
    )
    best_per_pattern = patterns.groupBy("place", "rest").agg(
        F.min("rank").alias("best")
    )
    best_matches = (
        lookup(patterns, best_per_pattern, "place", "rest")
        .groupBy("plain")
        .agg(F.min("best").alias("best"))
    )
    suggestion = F.when(F.col("best.rarity") < F.col("rank.rarity"), F.col("best"))
    return lookup(ranked, best_matches, "plain").select(
        *names.columns,
        suggestion["name"].alias(f"suggested_{column}"),
        (suggestion.plain != F.col("plain")).cast("int").alias("edits"),
    )


def suggest_market_name_corrections(stores: DataFrame, offers: DataFrame) -> DataFrame:
    """List each market name in the store catalog and offer calendar, with its row count in each and a suggested spelling."""
    sources = {"store_rows": stores, "offer_rows": offers}
    occurrences = union_by_name(
        table.select("market", F.lit(1).alias(name)) for name, table in sources.items()
    )
    market_counts = (
        occurrences.filter(all_not_null("market"))
        .groupBy("market")
        .agg(*[F.count(name).alias(name) for name in sources])
    )
    return suggest_spellings(
        market_counts, "market", F.col("store_rows") + F.col("offer_rows")
    )
