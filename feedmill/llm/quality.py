"""Quality rules that compare a document with ordinary text of its language, in built-in functions only."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    least,
    length,
    lit,
    ln,
    log2,
    median,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from feedmill.llm.corpus import documents
from feedmill.operators.frames import evaluate_once
from feedmill.operators.ranking import top_n_per_key
from feedmill.scratch import Scratch, materialize_result

_ASCII_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"

# Capitals, digits and sentence punctuation. Other letters, white space and everything else are three more classes.
_MARKED_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r".,;:'\x22()\-‐-‟、。")
_CLASS_COUNT = len(_MARKED_CLASSES) + 3
_POSITION_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class QualityRules:
    """What a document must meet. Distances are Jensen-Shannon distances in bits, from 0 to 1.

    Histograms of short texts stray by chance, so a distance is judged only from the given length on,
    and against a language of at least ``min_reference_words``. The squared limit also rises by
    ``noise_allowance`` times the divergence that sampling alone is expected to cause.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    common_words: int = 12
    max_character_distance: float = 0.22
    max_word_distance: float = 0.30
    min_characters_to_compare: int = 80
    min_words_to_compare: int = 30
    min_reference_words: int = 2000
    noise_allowance: float = 2.0


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Each document's counts, its distances from the reference of its ``lang``, and whether it is ``kept``.

    Words are the runs between ASCII white space. The counts are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words``
    (words in a window that the text holds twice or more). ``base_failed`` marks too few words or too
    many repeated ones. Other documents are kept unless ``character_distance`` or ``word_distance`` is
    too large. ``references`` defaults to ``language_references`` of the documents themselves.

    A distance is null, and passes, if the text is too short for it or its language is null or has no
    reference. A null or empty text has no words and fails. Rows without an id are ignored, rows that
    share one are one document, and no documents give no rows.
    """
    docs = documents(docs, "lang")
    if references is None:
        profiles, references = _build_profiles_and_references(docs, rules)
    else:
        profiles = _build_profiles(
            docs, references.select("lang", "common_words"), rules
        )
    counted = profiles.join(references, "lang", "left")

    n_words = col("n_words")
    characters = _array_sum(col("character_counts"))
    compared = counted.withColumns(
        {
            "word_chars": characters - col("character_counts")[0],
            "base_failed": (n_words < rules.min_words)
            | (100 * col("n_repeat_words") > rules.max_repeat_percent * n_words),
            "character_distance": when(
                characters >= max(rules.min_characters_to_compare, 1),
                jensen_shannon_distance(
                    col("character_counts"), col("character_shares")
                ),
            ),
            "word_distance": when(
                n_words >= max(rules.min_words_to_compare, 1),
                jensen_shannon_distance(col("word_counts"), col("word_shares")),
            ),
        }
    )

    def strays(kind: str, limit: float) -> Column:
        counts = col(f"{kind}_counts")
        by_chance = try_divide(size(counts) - 1, 8 * ln(lit(2)) * _array_sum(counts))
        return coalesce(
            col(f"{kind}_distance") ** 2 > limit**2 + rules.noise_allowance * by_chance,
            lit(False),
        )

    unusual = strays("character", rules.max_character_distance) | strays(
        "word", rules.max_word_distance
    )
    return compared.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~col("base_failed") & ~unusual).alias("kept"),
        *("character_distance", "word_distance"),
    )


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """For each ``lang`` with enough text, its ``character_shares``, ``common_words`` and ``word_shares``.

    All documents count. Character shares are medians over documents, which junk does not move. Equally
    frequent words are taken in binary order. The last word share is that of all other words.
    """
    return _build_profiles_and_references(documents(docs, "lang"), rules)[1]


def jensen_shannon_distance(counts: Column, shares: Column) -> Column:
    """The distance between a histogram that is not all zero and a distribution over the same bins."""

    def term(own: Column, other: Column) -> Column:
        return when(own > 0, own * log2(2 * own / (own + other))).otherwise(0.0)

    terms = zip_with(
        _normalize_counts(counts), shares, lambda p, q: (term(p, q) + term(q, p)) / 2
    )
    return sqrt(F.abs(aggregate(terms, lit(0.0), lambda total, value: total + value)))


def _build_profiles_and_references(
    docs: DataFrame, rules: QualityRules
) -> tuple[DataFrame, DataFrame]:
    """The documents' saved profiles, and the references that follow from them."""
    # Shares are rounded, so that an exact median needs only a bounded table of counts.
    medians = (
        median(F.round(col("shares")[index], 4)) for index in range(_CLASS_COUNT)
    )
    sums = (F.sum(get("word_counts", index)) for index in range(rules.common_words + 1))
    with Scratch(docs.sparkSession) as scratch:
        common = scratch.keep(_find_common_words(docs, rules.common_words))
        profiles = materialize_result(_build_profiles(docs, common, rules))
        languages = (
            evaluate_once(profiles, shares=_normalize_counts(col("character_counts")))
            .groupBy("lang")
            .agg(
                array(*medians).alias("characters"),
                array_compact(array(*sums)).alias("words"),
            )
            .filter(_array_sum(col("words")) >= rules.min_reference_words)
            .withColumns(
                {
                    "character_shares": _normalize_counts(col("characters")),
                    "word_shares": _normalize_counts(col("words")),
                }
            )
        )
        return profiles, materialize_result(
            languages.drop("characters", "words").join(common, "lang")
        )


def _find_common_words(docs: DataFrame, count: int) -> DataFrame:
    words = docs.filter(col("lang").isNotNull()).select(
        "lang", explode(_words(_normalize_whitespace("text"))).alias("word")
    )
    commonest = top_n_per_key(
        words.groupBy("lang", "word").count(), ["lang"], [desc("count"), "word"], count
    )
    ranked = sort_array(collect_list(struct("position", "word")))
    return commonest.groupBy("lang").agg(ranked["word"].alias("common_words"))


def _build_profiles(
    docs: DataFrame, common: DataFrame, rules: QualityRules
) -> DataFrame:
    """Each document's counts and histograms."""
    spaced = col("spaced")
    words = col("words")
    marks = col("marks")
    joined = docs.join(common, "lang", "left").withColumn(
        "spaced", _normalize_whitespace("text")
    )
    counts = {
        "n_words": size(words).cast("bigint"),
        "n_symbols": _count_chars(marks, _SYMBOLS).cast("bigint"),
        "n_dup_lines": _count_duplicate_lines(col("text")).cast("bigint"),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window).cast(
            "bigint"
        ),
        "character_counts": _character_histogram(spaced, marks),
        "word_counts": _word_histogram(words, col("common_words")),
    }
    split = evaluate_once(
        joined, words=_words(spaced), marks=_extract_marked_chars(spaced)
    )
    return evaluate_once(split, **counts).select("doc_id", "lang", *counts)


def _normalize_whitespace(text: Column | str) -> Column:
    """The text with every kind of white space as a plain space."""
    for blank in "\t\n\v\f\r":
        text = replace(text, lit(blank), lit(" "))
    return text


def _words(spaced: Column) -> Column:
    return array_remove(F.split(spaced, " "), "")


def _extract_marked_chars(spaced: Column) -> Column:
    """What is left without spaces and letters that are not capitals. It is short, and so cheap to count in."""
    return regexp_replace(spaced, r"[a-z \p{Ll}\p{Lo}\p{Lm}\p{M}]+", "")


def _count_chars(marks: Column, characters: str) -> Column:
    return length(regexp_replace(marks, f"[^{characters}]+", ""))


def _character_histogram(spaced: Column, marks: Column) -> Column:
    """The counts of white space, of unmarked letters, of each marked class and of everything else."""
    marked = [_count_chars(marks, characters) for characters in _MARKED_CLASSES]
    others = length(regexp_replace(marks, f"[{''.join(_MARKED_CLASSES)}]+", ""))
    return _let(
        length(replace(spaced, lit(" "))),
        lambda visible: array(
            length(spaced) - visible, visible - length(marks), *marked, others
        ),
    )


def _word_histogram(words: Column, common: Column) -> Column:
    """The count of each common word, and then that of all other words."""

    def histogram(ranks: Column) -> Column:
        counts = transform(
            common, lambda _, index: size(ranks) - size(array_remove(ranks, index + 1))
        )
        return array_append(counts, size(words) - size(ranks))

    ranks = transform(words, lambda word: array_position(common, word).cast("int"))
    return when(common.isNotNull(), _let(array_remove(ranks, 0), histogram))


def _count_duplicate_lines(text: Column) -> Column:
    with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_ASCII_WHITESPACE}]")
    )
    return _let(with_words, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column, width: int) -> Column:
    """How many words lie in a window of ``width`` words that occurs more than once.

    Most texts have no two windows with one hash. In the others, windows are sorted as plain numbers, a
    hash with the position in its low bits, and only those that share a hash are compared as text.
    """

    def spelled_out(number: Column) -> Column:
        start = number.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            array_join(F.slice(words, start + 1, width), " ").alias("window"),
            start.alias("start"),
        )

    def covered(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, index: least(start - get(starts, index - 1), lit(width)),
        )
        return _array_sum(gaps)

    def count(hashes: Column) -> Column:
        numbers = transform(hashes, lambda code, start: shiftleft(code, 32) + start)
        suspects = transform(
            _find_duplicates_by_key(numbers, lambda number: shiftright(number, 32)),
            spelled_out,
        )
        starts = sort_array(
            _find_duplicates_by_key(suspects, lambda suspect: suspect["window"])[
                "start"
            ]
        )
        return when(
            size(array_distinct(hashes)) < size(hashes), _let(starts, covered)
        ).otherwise(0)

    def window_hash(start: Column) -> Column:
        return xxhash64(*(words[start + step] for step in range(width)))

    hashes = transform(sequence(lit(0), size(words) - width), window_hash)
    return when(size(words) > width, _let(hashes, count)).otherwise(0)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values whose key another value has too. Sorting the values must bring equal keys together."""

    def with_neighbour(ordered: Column) -> Column:
        def has_twin(value: Column, index: Column) -> Column:
            return (key(value) == key(get(ordered, index - 1))) | (
                key(value) == key(get(ordered, index + 1))
            )

        return F.filter(ordered, has_twin)

    return _let(sort_array(values), with_neighbour)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is mentioned."""
    return transform(array(value), use)[0]


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("bigint"), lambda total, count: total + count)


def _normalize_counts(counts: Column) -> Column:
    whole = aggregate(counts, lit(0.0), lambda total, count: total + count)
    return _let(
        whole, lambda total: transform(counts, lambda count: try_divide(count, total))
    )
