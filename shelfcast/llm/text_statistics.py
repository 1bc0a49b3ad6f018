"""Per-row counts and ratios for text quality filtering, computed with native Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.arrays import let
from shelfcast.llm.text import lines, null_to_empty, words

# Word n-gram size for repetition detection. An n-gram that occurs twice in a text counts as a repeat.
REPEAT_WINDOW = 3

# The characters that count as symbols.
_SYMBOL_PATTERN = "[#*$%&|<>]"


def _count_characters(text: Column, character_class: str) -> Column:
    return F.regexp_count(text, F.lit(character_class))


def _filter_duplicate_entries(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries of a sorted array whose ``key`` occurs more than once."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        return (key(entry) == key(F.get(sorted_array, i - 1))) | (
            key(entry) == key(F.get(sorted_array, i + 1))
        )

    return F.filter(sorted_array, is_duplicate)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting finds duplicate n-grams without a pairwise comparison. The first pass sorts integers with
    the n-gram's hash in the high bits and its position in the low bits, which cheaply rules out most
    n-grams. The remaining candidates are then sorted by their text.
    """

    def ngram_at(start: Column) -> Column:
        return F.slice(tokens, start, REPEAT_WINDOW)

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.hash(ngram_at(start)).cast("bigint"), 32).bitwiseOR(start)

    def to_ngram_struct(entry: Column) -> Column:
        start = entry.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.array_join(ngram_at(start), " ").alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    by_hash = F.sort_array(
        F.transform(
            F.sequence(F.lit(1), F.size(tokens) - REPEAT_WINDOW + 1),
            pack_hash_and_start,
        )
    )
    candidates = let(
        by_hash,
        lambda entries: _filter_duplicate_entries(
            entries, lambda entry: F.shiftright(entry, 32)
        ),
    )
    by_text = F.sort_array(F.transform(candidates, to_ngram_struct))
    repeats = let(
        by_text,
        lambda entries: _filter_duplicate_entries(entries, lambda entry: entry.text),
    )
    return F.when(
        F.size(tokens) > REPEAT_WINDOW,
        let(F.sort_array(repeats.start), count_covered_words),
    ).otherwise(0)


def text_counts(text: Column | str) -> Column:
    """Return a struct of counts over the whole text. All counts are 0 for null or empty text.

    ``n_words`` and ``n_distinct_words`` count whitespace-delimited words, and ``word_chars`` their
    code points. ``n_symbols``, ``n_capitals`` and ``n_digits`` count characters. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` those that duplicate an earlier one. ``n_repeat_words``
    counts the words in any n-gram of ``REPEAT_WINDOW`` words that occurs at least twice.
    """
    text = null_to_empty(text)

    def build_counts(parts: Column) -> Column:
        metrics = {
            "n_words": F.size(parts.words),
            "n_distinct_words": F.size(F.array_distinct(parts.words)),
            "word_chars": F.length(F.array_join(parts.words, "")),
            "n_symbols": _count_characters(text, _SYMBOL_PATTERN),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
            "n_digits": _count_characters(text, r"\d"),
            "n_lines": F.size(parts.lines),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
        }
        return F.struct(
            *[metric.cast("bigint").alias(name) for name, metric in metrics.items()]
        )

    non_blank_lines = F.filter(lines(text), lambda line: line.rlike(r"\S"))
    return let(
        F.struct(words(text).alias("words"), non_blank_lines.alias("lines")),
        build_counts,
    )


def text_ratios(counts: Column) -> dict[str, Column]:
    """Derive the metrics available to rules from ``text_counts``. A ratio with a zero denominator is 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.zeroifnull(F.try_divide(counts[numerator], counts[denominator]))

    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "distinct_share": ratio("n_distinct_words", "n_words"),
        "word_length": ratio("word_chars", "n_words"),
        "line_length": ratio("n_words", "n_lines"),
        "n_words": counts["n_words"].cast("double"),
    }
