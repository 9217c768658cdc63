"""Per-document text statistics, computed with built-in Spark functions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from nudgeworks.llm.columns import WORD_PATTERN, with_struct_fields

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5
_SHORT_WORD_CHARS = 3

# Features for the quality models: ratio name -> (numerator, denominator).
_RATIO_DEFINITIONS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
RATIOS = tuple(_RATIO_DEFINITIONS)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the count columns below and the ``RATIOS`` derived from them. All are 0 for null or empty text.

    - ``n_words``, ``n_distinct_words``, ``n_short_words`` (up to three characters) and ``word_chars`` (total code
      points in words). Words are delimited by ASCII whitespace.
    - ``n_capitals``, ``n_digits``, ``n_symbols`` (characters matching ``SYMBOLS``) and ``n_punctuation`` (characters
      in words that are neither letters nor digits).
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (non-blank lines that duplicate an earlier line).
    - ``n_repeat_words``: words covered by a repeated five-word window, including its first occurrence.
    """
    text = coalesce(col(text_col), lit(""))
    words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Prose is mostly lowercase letters and spaces, so strip those before counting the other character classes.
    rare_chars = regexp_replace(
        regexp_replace(text, "[a-z ]+", ""), r"[\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+", ""
    )
    parts = struct(
        words.alias("words"), lines.alias("lines"), rare_chars.alias("unusual")
    )
    counts_df = with_struct_fields(
        docs,
        _bind_once(
            parts,
            lambda part: _build_counts_struct(
                part["words"], part["lines"], part["unusual"]
            ),
        ),
    )
    return counts_df.withColumns(
        {
            name: coalesce(try_divide(*operands), lit(0.0))
            for name, operands in _RATIO_DEFINITIONS.items()
        }
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def _build_counts_struct(words: Column, lines: Column, rare_chars: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return length(rare_chars) - length(
            regexp_replace(rare_chars, f"{char_class}+", "")
        )

    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "n_short_words": size(
            F.filter(words, lambda word: length(word) <= _SHORT_WORD_CHARS)
        ),
        "word_chars": length(concat_ws("", words)),
        "n_capitals": count_chars(r"[\p{Lu}\p{Lt}]"),
        "n_digits": count_chars(r"\p{N}"),
        "n_symbols": count_chars(SYMBOLS),
        "n_punctuation": count_chars(r"[^\p{L}\p{N}]"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > REPEAT_WINDOW, _count_repeat_words(words)
        ).otherwise(0),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Hashes only select candidates, which are then compared exactly."""

    def build_window(start: Column) -> Column:
        window = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        spans = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(spans, lit(0), lambda acc, span: acc + span)

    candidate_starts = _bind_once(_window_hashes(words), _starts_with_shared_hash)
    repeated_windows = _filter_to_duplicates(
        transform(candidate_starts, build_window), lambda item: item["window"]
    )
    return _bind_once(sort_array(repeated_windows["start"]), count_covered_words)


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window by repeatedly combining the hashes of two shorter windows."""

    def extend_windows(items: Column, step: int) -> Column:
        def hash_pairs(values: Column) -> Column:
            return zip_with(
                values,
                F.slice(values, step + 1, size(values)),
                lambda left, right: xxhash64(left, right),
            )

        return _bind_once(items, hash_pairs)

    hashes, window_size = words, 1
    while step := min(window_size, REPEAT_WINDOW - window_size):
        hashes = extend_windows(hashes, step)
        window_size = window_size + step
    return F.slice(hashes, 1, size(words) - REPEAT_WINDOW + 1)


def _starts_with_shared_hash(hashes: Column) -> Column:
    packed = transform(
        hashes, lambda value, start: shiftleft(value, 32).bitwiseOR(start)
    )
    duplicates = _filter_to_duplicates(packed, lambda item: shiftright(item, 32))
    starts = transform(duplicates, lambda item: item.bitwiseAND(0xFFFFFFFF).cast("int"))
    return when(size(array_distinct(hashes)) < size(hashes), starts).otherwise(array())


def _filter_to_duplicates(
    items: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key_func(item).isin(
                key_func(get(sorted_items, i - 1)), key_func(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return _bind_once(sort_array(items), keep_duplicates)
