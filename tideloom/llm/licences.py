"""Finding licence notices by their sentences (after German, Manabe and Inoue, 2010), in built-in expressions only."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideloom.llm.frames import other_columns, sanitised_text_col
from tideloom.llm.licence_rules import CATEGORIES, DEFAULT_CATALOGUE, LicenceCatalogue

UNKNOWN = "unknown"

# Licence texts are wrapped, so a single line break ends a sentence only around a line that is a licence tag.
_TAG_LINE_PATTERN = (
    r"(?im)(spdx-license-identifier|^[ \t#*/\"]*licen[sc]e\"?)[ \t]*[:=].*"
)
# A blank line does not end a heading over one short line, nor a grant that opens a list.
_HEADING_PATTERN = r"(?im)^#+[ \t]*licen[sc]e\s*\n(?=[^\r\n]{1,40}$)"
_LIST_START_PATTERN = r"(?i)(under (?:either of|(?:(?:any|either|one) of )?the following(?: licen[sc]es)?)):?\s*\n"
_LAYOUT_REPLACEMENTS = (
    (_HEADING_PATTERN, "License: "),
    (_LIST_START_PATTERN, "$1 "),
    (_TAG_LINE_PATTERN, "\n\n$0\n\n"),
)
_SENTENCE_END_PATTERN = r"[.!?](?<!\b[vV]\.)[\"')]?\s|\n[ \t\r#*/]*\n"
_NORMALISATION_REPLACEMENTS = (
    ("licence", "license"),
    (
        r"(?:https?://)?creativecommons\.org/(?:licenses|publicdomain)/",
        "creative commons ",
    ),
    (r"\([^()]{0,80}https?://[^()]{0,200}\)", " "),
    (r"(?:[^a-z0-9.]|(?<!\d)\.|\.(?!\d))", " "),
    (" +", " "),
    (r"(?:\bversion |\bv ?|(?<=gpl)v?)(?=\d)", " "),
    (" +", " "),
    (r"(?<=under )(\d(?:\.\d)?) of the ((?:[a-z]+ ){1,4}license)\b", "$2 $1"),
    (
        r"\bis (?!not |never |no longer )((?:[a-z0-9.]+ ){1,4})licensed ?$",
        "is licensed under $1license",
    ),
)


def _apply_replacements(text: Column, changes: Sequence[tuple[str, str]]) -> Column:
    return reduce(
        lambda so_far, change: F.regexp_replace(so_far, *change), changes, text
    )


def _normalise(sentence: Column) -> Column:
    return F.trim(_apply_replacements(F.lower(sentence), _NORMALISATION_REPLACEMENTS))


def _identify_sentence(sentence: Column, catalogue: LicenceCatalogue) -> Column:
    """The known sentences within a normalised one, by position. An unknown one counts if it speaks of licensing."""
    places = F.array(
        *(
            F.struct(
                F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("place"),
                F.lit(name).alias("name"),
            )
            for name, pattern in catalogue.sentences.items()
        )
    )
    known = F.sort_array(F.filter(places, lambda found: found["place"] > 0))["name"]
    unknown = F.array_compact(F.array(F.when(sentence.contains("license"), UNKNOWN)))
    return F.transform(
        F.array(known),
        lambda names: F.when(F.size(names) > 0, names).otherwise(unknown),
    )[0]


def sentence_ids(text: Column, catalogue: LicenceCatalogue) -> Column:
    """The identifiers of a text's licence sentences, in the order in which they stand."""

    def has_cue(passage: Column) -> Column:
        return passage.rlike(f"(?i){catalogue.cues}")

    sentences = F.split(
        _apply_replacements(text, _LAYOUT_REPLACEMENTS), _SENTENCE_END_PATTERN
    )
    legal = F.transform(F.filter(sentences, has_cue), _normalise)
    ids = F.flatten(
        F.transform(legal, lambda sentence: _identify_sentence(sentence, catalogue))
    )
    return F.when(has_cue(text), ids).otherwise(F.array())


def match_rules(ids: Column, catalogue: LicenceCatalogue) -> Column:
    """The sorted licences whose rules match a sequence of identifiers. A match is replaced by <=licence>."""
    rules = F.array(
        *(
            F.array(F.lit(rule.sequence), F.lit(f"<={rule.licence}>"))
            for rule in catalogue.rules
        )
    )
    sequence = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    rewritten = F.aggregate(
        rules, sequence, lambda rest, rule: F.regexp_replace(rest, rule[0], rule[1])
    )
    found = F.regexp_extract_all(
        F.when(F.size(ids) > 0, rewritten).otherwise(""), F.lit("<=([^>]+)>")
    )
    return F.sort_array(F.array_distinct(found))


def scan_licences(
    docs: DataFrame, catalogue: LicenceCatalogue = DEFAULT_CATALOGUE, text: str = "text"
) -> DataFrame:
    """Add ``licenses``, the most restrictive ``category`` among them, and the ``sentence_ids`` behind both.

    A text without a notice, or a null one, has no licences and a null category. Naming a licence without granting
    it is no notice; such a sentence is "unknown", which marks the document for review. Nothing is shuffled.
    """
    kept = other_columns(docs, ["licenses", "category", "sentence_ids"])
    # Exploding an array of one keeps the optimiser from repeating the work wherever its result is used.
    ids = F.explode(F.array(sentence_ids(sanitised_text_col(text), catalogue))).alias(
        "sentence_ids"
    )
    licences = F.explode(F.array(match_rules(F.col("sentence_ids"), catalogue))).alias(
        "licenses"
    )
    strictness = {
        rule.licence: CATEGORIES.index(rule.category) for rule in catalogue.rules
    }
    ranks = F.map_from_arrays(F.lit(list(strictness)), F.lit(list(strictness.values())))
    strictest = F.array_max(F.transform("licenses", lambda licence: ranks[licence]))
    category = F.when(F.size("licenses") > 0, F.lit(list(CATEGORIES))[strictest])
    matched = docs.select(*kept, ids).select("*", licences)
    return matched.select(*kept, "licenses", category.alias("category"), "sentence_ids")
