"""Licence detection by hashing normalized text.

Two variants of a licence normalize to the same text if they differ only in case, punctuation,
whitespace, line wrapping, comment markers, list numbers, copyright lines, holder names or
equivalent spellings. Digests of the normalized text are hash-joined to a catalogue, so the entire
licence text must match: a changed or added word, such as "not", prevents a match. Inside a longer
document, such as a source file, a licence matches if all its paragraph digests appear in sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from fareline.functions.names import to_aliased_columns
from fareline.llm.corpus import deduplicate_by_doc_id, select_id_and_text
from fareline.llm.staging import Staged, stage

# Maps spellings (or stems) that are equivalent in a licence to their normalized form.
EQUIVALENT_SPELLINGS = {
    "&": " and ",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https:": "http:",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Phrases that precede and follow the copyright holder's name in the licence terms.
_HOLDER_NAME_DELIMITERS = (
    ("neither the name of", "nor the names"),
    ("software is provided by", "as is and"),
    ("event shall", "be liable"),
)
_HOLDER_NAME_PATTERN = r"(?:\n?.){1,100}?\n?"

# Line prefixes that are not part of the terms: copyright statements and list numbers. A copyright
# statement must have a symbol or a year, so a wrapped line starting "copyright notice" is kept.
_COPYRIGHT_PATTERN = (
    r"(?:copyright:? *(?:\(c\)|©|\d{4}|[<\[{](?:year|yyyy))|©|\(c\) *\d{4})"
)
_ITEM_NUMBER_PATTERN = r"(?:\d{1,2}\.|\(?(?:\d{1,2}|[a-z])\))(?= +\p{L})"
_LINE_PREFIX_PATTERN = rf"(?m)^[\t !#%*/;>-]*+(?:{_COPYRIGHT_PATTERN}.*?(?=all rights reserved|$)|{_ITEM_NUMBER_PATTERN})"

# On its own this line is a notice; in a longer text it is just part of the copyright statement.
_ALL_RIGHTS_RESERVED = "allrightsreserved"

_PARAGRAPH_BREAK_PATTERN = "\n\n+"


def read_licence_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder with one text file per licence, named after the licence."""
    texts = spark.read.text(folder, wholetext=True)
    licence = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return texts.select(licence.alias("licence"), col("value").alias("text"))


def find_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find every document, or part of one, that matches a (licence, text) catalogue entry.

    Returns doc_id, licence, scope ('text', 'paragraphs', 'paragraph' or 'line'), the zero-based
    position of the first paragraph or of the line, and the digest. Matches may overlap, and a
    single-line paragraph counts as a line. A text listed under several licences produces a row for
    each. Entries with no alphanumeric characters or a null licence never match, nor do empty
    documents. Null or duplicate ids are handled as in ``deduplicate_by_doc_id``.
    """
    return _find_complete_matches(_join_catalogue(docs, catalogue))


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate the matches from ``find_licences`` into one row per document.

    Returns doc_id, the sorted licences, n_licences, is_licence (the full text is a licence) and the
    digest of the normalized text. If the full text is a licence, notices inside it are not reported
    separately.
    """
    units = _join_catalogue(docs, catalogue)
    return (
        units.filter("scope = 'text'")
        .select("doc_id", "digest")
        .unionByName(
            _find_complete_matches(units).drop("digest"), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(
            expr("collect_set(licence) AS inside"),
            expr("collect_set(IF(scope = 'text', licence, NULL)) AS whole"),
            expr("max(digest) AS digest"),
        )
        .selectExpr("*", "size(whole) > 0 AS is_licence")
        .selectExpr("*", "sort_array(IF(is_licence, whole, inside)) AS licences")
        .selectExpr(
            "doc_id", "licences", "size(licences) AS n_licences", "is_licence", "digest"
        )
    )


def _join_catalogue(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join text units to the catalogue on digest, keeping matches and all full-text units."""
    units = _hash_text_units(docs).join(
        _build_catalogue_digests(catalogue).lookup, "digest", "left"
    )
    return stage(units.filter("scope = 'text' OR licence IS NOT NULL")).rows


def _find_complete_matches(units: DataFrame) -> DataFrame:
    """Return matches where every part of a catalogue entry appears at its expected offset."""
    eligible = units.filter(
        "n_parts = 1 AND stands_alone OR n_parts > 1 AND scope = 'paragraph'"
    )
    location = to_aliased_columns(
        {"scope": "IF(n_parts = 1, scope, 'paragraphs')", "position": "position - part"}
    )
    part_counts = eligible.groupBy(
        "doc_id", "licence", *location, "wording", "cut", "n_parts"
    ).count()
    matches = part_counts.filter("count = n_parts")
    return matches.selectExpr(
        "doc_id", "licence", "scope", "position", "wording AS digest"
    )


def _normalize_lines(text_col: str) -> Column:
    """Normalize a text column for matching, preserving line breaks."""
    normalized = regexp_replace(lower(text_col), _LINE_PREFIX_PATTERN, "")
    for spelling, replacement in EQUIVALENT_SPELLINGS.items():
        normalized = replace(normalized, lit(spelling), lit(replacement))
    normalized = regexp_replace(replace(normalized, lit(" ")), r"[^\p{L}\p{N}\n]+", "")
    for before, after in _HOLDER_NAME_DELIMITERS:
        holder_pattern = (before + _HOLDER_NAME_PATTERN + after).replace(" ", r"\n?")
        normalized = regexp_replace(
            normalized, holder_pattern, (before + after).replace(" ", "")
        )
    return normalized


def _digest(lines: Column) -> Column:
    terms = nullif(array_join(array_remove(lines, _ALL_RIGHTS_RESERVED), ""), lit(""))
    return sha2(coalesce(terms, array_max(lines)), 256)


def _build_catalogue_digests(catalogue: DataFrame) -> Staged:
    """Hash each catalogue entry both as a full text and paragraph by paragraph.

    ``wording`` is the full-text digest, ``cut`` identifies the split, and ``part`` is the index
    within that split.
    """

    def hash_text(text: Column) -> Column:
        return _digest(split(text, "\n"))

    paragraph_digests = transform(split("text", _PARAGRAPH_BREAK_PATTERN), hash_text)
    splits = explode(array(array("wording"), paragraph_digests)).alias("parts")
    return stage(
        catalogue.select(
            "licence", btrim(_normalize_lines("text"), lit("\n")).alias("text")
        )
        .filter("licence IS NOT NULL AND text != ''")
        .withColumn("wording", hash_text(col("text")))
        .select("licence", "wording", splits)
        .distinct()
        .selectExpr("*", "xxhash64(parts) AS cut", "size(parts) AS n_parts")
        .selectExpr(
            "licence",
            "wording",
            "cut",
            "n_parts",
            "posexplode(parts) AS (part, digest)",
        )
    )


def _hash_text_units(docs: DataFrame) -> DataFrame:
    """Compute digests for each document's full text, paragraphs and lines.

    A single-line paragraph can only match as part of a multi-paragraph entry; ``stands_alone`` is
    true for every other unit.
    """

    def build_unit(
        scope: str, position: Column, digest: Column, standalone: Column | bool = True
    ) -> Column:
        fields = {
            "scope": scope,
            "position": position,
            "digest": digest,
            "stands_alone": standalone,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    def hash_paragraph(text: Column, position: Column) -> Column:
        digest = when(size("paragraphs") > 1, _digest(split(text, "\n")))
        return build_unit(
            "paragraph", position, digest, btrim(text, lit("\n")).contains("\n")
        )

    def hash_line(text: Column, position: Column) -> Column:
        return build_unit("line", position, when(text != "", sha2(text, 256)))

    full_text = array(build_unit("text", lit(0), _digest(col("lines"))))
    units = concat(
        full_text,
        transform("paragraphs", hash_paragraph),
        transform("lines", hash_line),
    )
    return (
        deduplicate_by_doc_id(select_id_and_text(docs))
        .select("doc_id", _normalize_lines("text").alias("text"))
        .withColumn("lines", split("text", "\n"))
        .withColumn("paragraphs", split("text", _PARAGRAPH_BREAK_PATTERN))
        .select("doc_id", inline(units))
        .filter("digest IS NOT NULL")
    )
