"""Fuzzy line-level deduplication by edit distance, using only Spark SQL functions.

This is a deletion-neighbourhood join. A *variant* of a line is the prefix and suffix around a gap,
where the gap either deletes one character or sits between two. Two lines are within one edit if
and only if they share a variant. All lines that share a variant are within one edit of each other,
so each is compared only with the earliest of them, which avoids an all-pairs comparison.

A line has twice as many variants as characters, and most lines share none. The gap therefore
starts at half the line and is narrowed in steps, each time only where another line has the same
prefix and suffix. This pruning misses no pairs, and a line without neighbours needs only four keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    least,
    left,
    levenshtein,
    lit,
    posexplode,
    right,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from forecourt.distributed.columns import with_columns_no_pushdown
from forecourt.distributed.keyed import skew_join, first_per_key
from forecourt.distributed.sieve import bloom_prefilter
from forecourt.llm.documents import DOC_KEY, WHITE_SPACE, select_keyed_texts
from forecourt.sources.scratch import materialize

# A line's text is identified by two independent hashes.
_LINE_KEY = ("line_hash", "line_check")
_POSITION_KEY = (*DOC_KEY, "line_no")
# Each step narrows a gap to width ** exponent; the last step leaves a single character.
_GAP_NARROWING_EXPONENTS = (0.5, 0.0)
# Marks an edited position in a wildcard form. Safe because lines never contain a newline.
_WILDCARD = "\n"


def deduplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove exact and near-duplicate lines across all documents.

    Returns one row per document: ``doc_id, text, n_lines, n_removed, removed_lines``. ``text``
    holds the remaining lines and ``removed_lines`` the zero-based indices of the removed ones.

    A line is removed if an earlier input line, ordered by ``doc_id`` and then by position, is
    within ``max_edits`` character insertions, deletions or substitutions of it, even if that
    earlier line is itself removed.

    Lines are split on line feeds. Blank lines are always kept, and a null or empty text has no
    lines. Duplicate rows are treated as one document and get the same result. Each edit allowed
    beyond the first multiplies the cost by twice the line length.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    texts = select_keyed_texts(docs)
    forms = _expand_wildcard_forms(texts, wildcards=max(max_edits - 1, 0))
    half_hashes = array(*[_variant_hash(gap) for gap in _initial_gaps(col("length"))])
    line_index = materialize(
        forms.select(
            *_POSITION_KEY,
            *_LINE_KEY,
            "form_hash",
            "length",
            half_hashes.alias("halves"),
        ),
        "line-index",
    )
    matches = (
        line_index.groupBy(*_LINE_KEY)
        .agg(F.min(struct(*_POSITION_KEY)).alias("earlier"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    if max_edits:
        matches = matches.unionByName(_find_earlier_matches(line_index, forms))
    earliest = materialize(
        matches.groupBy(*_LINE_KEY).agg(F.min("earlier").alias("earliest")),
        "earliest-lines",
    )
    removed_lines = (
        skew_join(
            bloom_prefilter(line_index, earliest, _LINE_KEY),
            earliest,
            _LINE_KEY,
            "inner",
        )
        .filter(struct(*_POSITION_KEY) > col("earliest"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_set("line_no")).alias("removed_lines"))
    )
    return _remove_lines(skew_join(texts, removed_lines, DOC_KEY))


def _expand_wildcard_forms(texts: DataFrame, wildcards: int) -> DataFrame:
    """Expand each non-blank line into every form with ``wildcards`` inserted or substituted wildcards.

    The wildcards cover all but the last allowed edit. With none, the only form is the line itself.
    """
    lines = texts.select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "form")
    )
    form, position = col("form"), col("at")
    forms = lines.filter(form.rlike(f"[^{WHITE_SPACE}]")).withColumns(
        {"line_hash": xxhash64(form), "line_check": xxhash64(lit(1), form)}
    )
    for _ in range(wildcards):
        edited_forms = [
            concat(
                left(form, position),
                lit(_WILDCARD),
                substr(form, position + 1 + n_deleted),
            )
            for n_deleted in (0, 1)
        ]
        forms = forms.withColumn("at", explode(sequence(lit(0), F.length(form))))
        forms = forms.withColumn("form", explode(array(*edited_forms))).drop("at")
    return forms.withColumns({"form_hash": F.hash(form), "length": F.length(form)})


def _gap(size: Column, start: Column, end: Column) -> Column:
    """Build a gap struct for ``[start, end)`` in the longer line of a pair, of length ``size``."""
    return struct(size.alias("size"), start.alias("start"), end.alias("end"))


def _initial_gaps(length: Column) -> list[Column]:
    """Return the half-line gaps for a line as both the longer and the shorter line of a pair."""
    gaps = []
    for size in (length, length + 1):
        half = shiftright(size + 1, 1)
        gaps += [_gap(size, lit(0), half), _gap(size, size - half, size)]
    return gaps


def _text_outside_gap(gap: Column, form_column: str) -> list[Column]:
    return [
        left(col(form_column), gap["start"]),
        right(col(form_column), gap["size"] - gap["end"]),
    ]


def _text_inside_gap(gap: Column, form_column: str) -> Column:
    width = F.length(form_column) - gap["start"] - (gap["size"] - gap["end"])
    return substr(col(form_column), gap["start"] + 1, width)


def _variant_hash(gap: Column) -> Column:
    return xxhash64(gap["size"], gap["start"], *_text_outside_gap(gap, "form"))


def _find_earlier_matches(line_index: DataFrame, forms: DataFrame) -> DataFrame:
    """Return line keys with the first positions of earlier, different lines within the edit limit."""
    form_key = [*_LINE_KEY, "form_hash"]
    half_variants = line_index.select(
        "*", posexplode("halves").alias("half", "variant")
    ).select(
        *_POSITION_KEY,
        *form_key,
        "variant",
        get(array(*_initial_gaps(col("length"))), "half").alias("gap"),
    )
    gaps = materialize(
        first_per_key(_shared(half_variants), [*form_key, "variant"], _POSITION_KEY),
        "gaps",
    )
    candidate_forms = bloom_prefilter(forms, gaps, ["doc_id", "line_no"]).select(
        *form_key, "form"
    )
    candidate_forms = skew_join(
        candidate_forms, gaps.select(*form_key), form_key, "left_semi"
    )
    candidate_forms = materialize(candidate_forms.distinct(), "close-lines")
    for exponent in _GAP_NARROWING_EXPONENTS:
        narrowed_gaps = _narrow_gaps(
            skew_join(gaps, candidate_forms, form_key, "inner"), exponent
        )
        gaps = _shared(materialize(narrowed_gaps, "variants"))

    variants = materialize(
        skew_join(gaps, candidate_forms, form_key, "inner"), "shared-variants"
    )
    first_occurrences = first_per_key(variants, ["variant"], _POSITION_KEY).select(
        "variant", struct(*_POSITION_KEY).alias("earlier"), col("form").alias("other")
    )
    # Exclude the common prefix and suffix from the edit distance to keep it linear on long lines.
    gap = col("gap")
    affixes_match = array(*_text_outside_gap(gap, "form")) == array(
        *_text_outside_gap(gap, "other")
    )
    distance = levenshtein(
        _text_inside_gap(gap, "form"), _text_inside_gap(gap, "other")
    )
    return (
        skew_join(variants, first_occurrences, ["variant"], "inner")
        .filter(
            (col("earlier") < struct(*_POSITION_KEY)) & affixes_match & (distance <= 1)
        )
        .select(*_LINE_KEY, "earlier")
    )


def _shared(variants: DataFrame) -> DataFrame:
    """Keep the rows whose variant is shared by at least two distinct lines."""
    is_shared = F.min("line_hash") != F.max("line_hash")
    keys = variants.groupBy("variant").agg(is_shared.alias("several")).filter("several")
    keys = materialize(keys.select("variant"), "shared-keys")
    return skew_join(
        bloom_prefilter(variants, keys, ["variant"]), keys, ["variant"], "left_semi"
    )


def _narrow_gaps(gaps: DataFrame, exponent: float) -> DataFrame:
    gap, start = col("gap"), col("start")
    width = ceil(F.pow(gap["end"] - gap["start"], exponent)).cast("int")
    return (
        gaps.withColumn("start", explode(sequence(gap["start"], gap["end"] - 1, width)))
        .withColumn("gap", _gap(gap["size"], start, least(start + width, gap["end"])))
        .withColumn("variant", _variant_hash(gap))
        .drop("start", "form")
    )


def _remove_lines(texts: DataFrame) -> DataFrame:
    lines = col("lines")
    removed_indices = coalesce("removed_lines", array().cast("array<int>"))
    kept_indices = array_except(sequence(lit(0), F.size(lines) - 1), removed_indices)
    return with_columns_no_pushdown(texts, {"lines": split("text", "\n")}).select(
        "doc_id",
        array_join(transform(kept_indices, lambda i: get(lines, i)), "\n").alias(
            "text"
        ),
        when(col("text") == "", 0)
        .otherwise(F.size(lines))
        .cast("long")
        .alias("n_lines"),
        F.size(removed_indices).cast("long").alias("n_removed"),
        removed_indices.alias("removed_lines"),
    )
