"""Detect licence texts and notices by Dice similarity, using only DataFrame operations.

A document is split into segments at line and sentence boundaries. A passage is any sequence of
consecutive segments, and is compared with the templates as a set of word bigrams:
`dice = 2 |A & B| / (|A| + |B|)`. Reaching a threshold `t` requires both the overlap and the smaller
set to be at least `t / (2 - t)` of the larger. The search applies three lossless pruning rules:

* a template is a candidate only if the whole document contains enough of its bigrams, so most
  documents are read once and never segmented;
* a passage is extended only while it is still small enough to match the candidate;
* a passage is skipped if it shares as many bigrams without its first or its last segment.

There is no delimiter between the holder in a copyright statement and a notice that follows it, so
each word of a statement is its own segment, and documents are matched both with and without these
statements. Rewrapping lines changes where a statement ends, so verbatim copies are also matched
against the template with its own statements left in.

The templates are embedded in the query plan as literals, so a scan needs no join or shuffle.
"""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.llm.documents import let, clean_text
from tremorcast.llm.license_templates import TEMPLATES
from tremorcast.sources.local import create_local_dataframe

Templates = Mapping[str, Sequence[str]]

_WORD = r"[\p{L}\p{N}]+"
_COPYRIGHT = r"copyright (?:\(c\)|©|\d{4})"
_COPYRIGHT_STATEMENT = rf"{_COPYRIGHT}[^.\n]*"
_SEGMENT = rf"(?s){_COPYRIGHT_STATEMENT}|.+?(?:(?<=[.!?]\s|\n)|(?={_COPYRIGHT})|\z)"
# Prevents floating-point error from pruning a pair that lies exactly on a bound.
_TOLERANCE_FACTOR = 1 - 1e-9
# Matches sort best first. Each spans `length` segments starting at index `first`.
_MATCHES_TYPE = "array<struct<minus_dice: double, minus_shared: int, license: string, length: int, first: int>>"


def scan_licenses(
    documents: DataFrame,
    templates: Templates = TEMPLATES,
    threshold: float = 0.8,
    output: str = "licenses",
) -> DataFrame:
    """Add an array column `output` of `(license, dice, passage)` findings, sorted best first.

    `templates` maps a licence name to its template texts. A passage matches a template if their
    Dice similarity is at least `threshold`. When matches overlap, the best is kept; ties are broken
    by most shared bigrams, then by licence name in code point order. A match never suppresses one
    with over twice as many shared bigrams, so a licence text is not lost to a phrase within it.

    Matching ignores case, punctuation, layout, the spelling "licence" and copyright holders. A text
    with fewer than two words has no findings. An existing column named `output` is replaced.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    prepared_templates = _prepare_templates(documents.sparkSession, templates)

    def scan_text(text: Column) -> Column:
        def match_candidates(candidates: Column) -> Column:
            def match_variants(variants: Column) -> Column:
                matches = F.transform(
                    variants,
                    lambda segments: _find_matches(segments, candidates, threshold),
                )
                return _build_findings(
                    _resolve_overlaps(F.flatten(matches)), variants[0]
                )

            findings = let(_segment_variants(text), match_variants)
            return F.when(F.size(candidates) > 0, findings).otherwise(F.array())

        combined_text = F.array_join(
            F.array_distinct(F.array(text, _strip_copyright_statements(text))), " "
        )
        return let(
            _find_candidate_templates(
                combined_text, prepared_templates, _min_overlap_ratio(threshold)
            ),
            match_candidates,
        )

    return documents.withColumn(output, let(_normalise_text(clean_text()), scan_text))


def _min_overlap_ratio(threshold: float) -> float:
    return threshold / (2 - threshold) * _TOLERANCE_FACTOR


def _normalise_text(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def _strip_copyright_statements(text: Column) -> Column:
    return F.regexp_replace(text, _COPYRIGHT_STATEMENT, "")


def _segment_variants(text: Column) -> Column:
    """Return the text's segments, plus a variant with copyright statements blanked if it has any."""

    def build_variants(segments: Column) -> Column:
        def build_variant(transform_word: Callable[[Column], Column]) -> Column:
            def split_statement(segment: Column) -> Column:
                words = F.regexp_extract_all(
                    segment, F.lit(rf"{_WORD}[^\p{{L}}\p{{N}}]*"), 0
                )
                is_statement = segment.rlike(f"^{_COPYRIGHT}")
                return F.when(
                    is_statement, F.transform(words, transform_word)
                ).otherwise(F.array(segment))

            return F.flatten(F.transform(segments, split_statement))

        return F.array_distinct(
            F.array(
                build_variant(lambda word: word), build_variant(lambda _: F.lit(""))
            )
        )

    return let(F.regexp_extract_all(text, F.lit(_SEGMENT), 0), build_variants)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _pairwise(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    def combine_adjacent(array: Column) -> Column:
        num_pairs = F.greatest(F.size(array) - 1, F.lit(0))
        return F.zip_with(
            F.slice(array, 1, num_pairs), F.slice(array, 2, num_pairs), combine
        )

    return let(items, combine_adjacent)


def _bigrams(words: Column) -> Column:
    return F.array_distinct(
        _pairwise(words, lambda first, second: F.concat_ws(" ", first, second))
    )


def _prepare_templates(spark: SparkSession, templates: Templates) -> list[dict]:
    """Return each template's `license` and `bigrams`, using the same expressions as for documents.

    A template with copyright statements gets a second, `verbatim`-only entry that includes them.
    """
    rows = [(name, text) for name, texts in templates.items() for text in texts]
    text = _normalise_text(F.col("text"))
    bigram_columns = _bigrams(_words(_strip_copyright_statements(text))), _bigrams(
        _words(text)
    )
    bigrams_df = create_local_dataframe(
        spark, rows, "license string, text string"
    ).select("license", *bigram_columns)
    prepared_templates = []
    for name, stripped_bigrams, full_bigrams in bigrams_df.collect():
        if stripped_bigrams:
            prepared_templates.append(
                {"license": name, "bigrams": stripped_bigrams, "verbatim": False}
            )
        if stripped_bigrams and full_bigrams != stripped_bigrams:
            prepared_templates.append(
                {"license": name, "bigrams": full_bigrams, "verbatim": True}
            )
    return prepared_templates


def _filter_known(items: Column, known_values: list[str]) -> Column:
    """Keep the items in `known_values`, which must contain only letters, digits and spaces."""
    # `isin` would call the JVM several times for each of many thousands of values.
    in_list = "', '".join(known_values)
    return F.call_function("filter", items, F.expr(f"item -> item IN ('{in_list}')"))


def _find_candidate_templates(
    text: Column, prepared_templates: list[dict], min_overlap_ratio: float
) -> Column:
    """Return the templates that share enough bigrams with the text for a match to be possible."""
    catalog = F.from_json(
        F.lit(json.dumps(prepared_templates)),
        "array<struct<license: string, bigrams: array<string>, verbatim: boolean>>",
    )
    known_bigrams = sorted(
        {bigram for template in prepared_templates for bigram in template["bigrams"]}
    )
    known_words = sorted(
        {word for bigram in known_bigrams for word in bigram.split(" ")}
    )
    # Dropping unknown words can only add known bigrams, and avoids building most of the others.
    text_bigrams = _filter_known(
        _bigrams(_filter_known(_words(text), known_words)), known_bigrams
    )

    def has_min_overlap(bigrams: Column, template: Column) -> Column:
        min_overlap = F.when(template["verbatim"], 1).otherwise(
            min_overlap_ratio
        ) * F.size(template["bigrams"])
        shared_bigrams = F.array_intersect(template["bigrams"], bigrams)
        return (F.size(bigrams) >= min_overlap) & (
            F.size(shared_bigrams) >= min_overlap
        )

    return let(
        text_bigrams,
        lambda bigrams: F.filter(
            catalog, lambda template: has_min_overlap(bigrams, template)
        ),
    )


def _bigram_occurrences(segments: Column) -> Column:
    """Return every `bigram` in order, with the segment indices of its `first` and `last` words.

    `opens` is the segment's word count if the bigram starts a segment, and 0 otherwise. `left` is
    the number of words remaining after the bigram in its last segment.
    """

    def annotate_words(words: Column, segment_index: Column) -> Column:
        return F.transform(
            words,
            lambda word, word_index: F.struct(
                word.alias("word"),
                segment_index.alias("piece"),
                F.when(word_index == 0, F.size(words)).otherwise(0).alias("opens"),
                (F.size(words) - 1 - word_index).alias("left"),
            ),
        )

    def build_occurrence(first: Column, last: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", first["word"], last["word"]).alias("bigram"),
            first["piece"].alias("first"),
            last["piece"].alias("last"),
            first["opens"].alias("opens"),
            last["left"].alias("left"),
        )

    return _pairwise(
        F.flatten(F.transform(F.transform(segments, _words), annotate_words)),
        build_occurrence,
    )


def _link_repeated_bigrams(occurrences: Column) -> Column:
    """Annotate each occurrence with the `previous` and `next` positions of the same bigram.

    `link` holds the occurrence and `place` its 1-based position. A missing neighbour gets position
    0 or size + 1. A passage's distinct bigrams are therefore the occurrences whose previous
    position is before its start, so they can be counted incrementally.
    """

    def add_sort_key(occurrence: Column, index: Column) -> Column:
        return F.struct(
            occurrence["bigram"].alias("key"),
            (index + 1).alias("place"),
            occurrence.alias("link"),
        )

    def link_neighbours(sorted_entries: Column) -> Column:
        def with_neighbours(entry: Column, index: Column) -> Column:
            def get_position(neighbour: Column, default: Column | int) -> Column:
                return F.when(
                    neighbour["key"] == entry["key"], neighbour["place"]
                ).otherwise(default)

            return F.struct(
                entry["place"].alias("place"),
                get_position(F.get(sorted_entries, index - 1), 0).alias("previous"),
                get_position(
                    F.get(sorted_entries, index + 1), F.size(sorted_entries) + 1
                ).alias("next"),
                entry["link"].alias("link"),
            )

        return F.sort_array(F.transform(sorted_entries, with_neighbours))

    return let(F.sort_array(F.transform(occurrences, add_sort_key)), link_neighbours)


def _find_matches(segments: Column, candidates: Column, threshold: float) -> Column:
    """Return the passages that reach the threshold with a candidate, as `_MATCHES_TYPE`."""

    def match_template(occurrences: Column, template: Column) -> Column:
        min_overlap = F.size(template["bigrams"]) * _min_overlap_ratio(threshold)
        size_limit = (
            F.floor(F.size(template["bigrams"]) / _min_overlap_ratio(threshold)) + 1
        )

        def match_from_start(start: Column, next_positions: Column) -> Column:
            # Once all the shared bigrams of the first segment have recurred, it is redundant.
            stop = F.array_max(
                F.slice(next_positions, start["place"], start["link"]["opens"])
            )
            window = F.slice(occurrences, start["place"], stop - start["place"])
            distinct = F.filter(
                window, lambda entry: entry["previous"] < start["place"]
            )
            truncated = F.slice(
                distinct, 1, F.least(size_limit, F.size(occurrences)).cast("int")
            )
            matches = let(
                truncated,
                lambda entries: _find_prefix_matches(
                    entries, next_positions, template, threshold
                ),
            )
            return F.when(
                (start["link"]["opens"] > 0) & (stop - start["place"] >= min_overlap),
                matches,
            )

        def match_from_all_starts(next_positions: Column) -> Column:
            matches_by_start = F.transform(
                occurrences, lambda start: match_from_start(start, next_positions)
            )
            return F.flatten(F.array_compact(matches_by_start))

        def get_next_position_if_shared(entry: Column) -> Column:
            is_shared = F.array_contains(template["bigrams"], entry["link"]["bigram"])
            return F.when(is_shared, entry["next"])

        return let(
            F.transform(occurrences, get_next_position_if_shared), match_from_all_starts
        )

    return let(
        _link_repeated_bigrams(_bigram_occurrences(segments)),
        lambda occurrences: F.flatten(
            F.transform(
                candidates, lambda template: match_template(occurrences, template)
            )
        ),
    )


def _find_prefix_matches(
    entries: Column, next_positions: Column, template: Column, threshold: float
) -> Column:
    """Match passages with a common start, whose distinct bigrams are listed in order in `entries`.

    `next_positions` has one element per bigram occurrence in the document, null unless the template
    contains that bigram. Returns null if too few bigrams are shared.
    """
    template_size = F.size(template["bigrams"])
    first_segment = entries[0]["link"]["first"]
    min_overlap = F.ceil(template_size * _min_overlap_ratio(threshold)).cast("int")

    def dice(num_shared: Column, passage_size: Column) -> Column:
        return 2 * num_shared / (passage_size + template_size)

    def match_prefixes(hit_indices: Column) -> Column:
        def build_match(num_shared: Column) -> Column:
            hit_index = hit_indices[num_shared - 1]
            occurrence = entries[hit_index]["link"]
            rest_of_segment = F.filter(
                F.slice(entries, hit_index + 2, occurrence["left"]),
                lambda entry: entry["link"]["last"] == occurrence["last"],
            )
            match = F.struct(
                (-dice(num_shared, hit_index + 1 + F.size(rest_of_segment))).alias(
                    "minus_dice"
                ),
                (-num_shared).alias("minus_shared"),
                template["license"].alias("license"),
                (occurrence["last"] - first_segment + 1).alias("length"),
                first_segment.alias("first"),
            )
            is_last_hit = ~F.get(entries, F.get(hit_indices, num_shared))["link"][
                "last"
            ].eqNullSafe(occurrence["last"])
            return F.when(
                (dice(num_shared, hit_index + 1) >= threshold) & is_last_hit, match
            )

        passages = F.transform(
            F.sequence(min_overlap, F.size(hit_indices)), build_match
        )
        min_dice = F.when(template["verbatim"], 1).otherwise(threshold)
        matches = F.filter(passages, lambda match: -match["minus_dice"] >= min_dice)
        return F.when(F.size(hit_indices) >= min_overlap, matches)

    def is_shared(index: Column) -> Column:
        return F.isnotnull(next_positions[entries[index]["place"] - 1])

    hit_indices = F.filter(F.sequence(F.lit(0), F.size(entries) - 1), is_shared)
    return F.when(F.size(entries) >= min_overlap, let(hit_indices, match_prefixes))


def _resolve_overlaps(matches: Column) -> Column:
    """Select matches greedily, best first, dropping those suppressed by an earlier selection."""

    def suppresses(better: Column, match: Column) -> Column:
        return (
            (match["first"] < better["first"] + better["length"])
            & (better["first"] < match["first"] + match["length"])
            & (2 * better["minus_shared"] <= match["minus_shared"])
        )

    def append_unless_suppressed(acc: Column, match: Column) -> Column:
        is_suppressed = F.exists(acc, lambda better: suppresses(better, match))
        return F.when(is_suppressed, acc).otherwise(F.concat(acc, F.array(match)))

    return F.aggregate(
        F.sort_array(matches), F.array().cast(_MATCHES_TYPE), append_unless_suppressed
    )


def _build_findings(matches: Column, segments: Column) -> Column:
    def build_finding(match: Column) -> Column:
        passage = F.array_join(
            F.slice(segments, match["first"] + 1, match["length"]), ""
        )
        return F.struct(
            match["minus_dice"].alias("distance"),
            match["license"].alias("license"),
            (-match["minus_dice"]).alias("dice"),
            F.btrim(passage, F.lit(" \n.!?")).alias("passage"),
        )

    findings = F.sort_array(F.array_distinct(F.transform(matches, build_finding)))
    return F.transform(findings, lambda finding: finding.dropFields("distance"))
