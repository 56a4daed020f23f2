"""Exact and near-duplicate line removal across a corpus, using only built-in Spark functions.

Two lines within edit distance k become equal after deleting at most k characters from each (Bocek
et al., "Fast Similarity Search in Large Dictionaries", 2007). Each deletion variant is hashed into
a join key, matching keys yield candidate pairs, and each pair is verified by edit distance.

A line has about as many variants as characters. Two lossless filters avoid that cost for most
lines: exact duplicates are detected by digest, and lines that share none of their k + 1 segments
with another line are pruned, since they cannot have a match within k edits.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.errors import InputError
from tillwatch.llm.documents import (
    deduplicate_by_key,
    quoted,
    materialize,
    select_texts,
)
from tillwatch.operators.core.frames import with_pushdown_barrier, get_parallelism
from tillwatch.operators.core.joins import join_with_size_check, join_aggregate

_WHITESPACE = " \t\r\f\v\n"
_LINE_KEYS = ["doc_id", "line_no"]


@dataclass(frozen=True)
class LineSettings:
    """Matching thresholds for line deduplication.

    Lines match if their edit distance is at most `max_edits`. If either is shorter than
    `min_chars`, they must match exactly, because a single edit in a short line usually produces a
    different word or number, such as "Yes" and "Yet".
    The number of deletion variants grows as line length to the power of `max_edits`.
    """

    max_edits: int = 1
    min_chars: int = 10

    def __post_init__(self) -> None:
        if not 0 <= 2 * self.max_edits < self.min_chars:
            raise InputError(
                "max_edits must be at least 0 and less than half of min_chars"
            )


def find_repeated_lines(
    docs: DataFrame, settings: LineSettings = LineSettings()
) -> DataFrame:
    """Return the `doc_id` and zero-based `line_no` of each line that duplicates an earlier one.

    Lines are ordered by `doc_id`, then `line_no`, and the earlier line may itself be a duplicate.
    Leading and trailing whitespace is ignored, and blank lines never match. `earlier` identifies
    the first exact match, or the first near match if there is none. `edits` is the edit distance
    to that line.
    """
    texts = select_texts(docs)
    lines = materialize(
        _explode_lines(texts).select(
            *_LINE_KEYS,
            F.unhex(F.md5("line")).alias("key"),
            _segment_keys(F.col("line"), F.col("length"), settings).alias("segments"),
        )
    )
    exact_duplicates = materialize(_find_exact_duplicates(lines.drop("segments")))
    if settings.max_edits == 0:
        return exact_duplicates
    distinct_lines = join_with_size_check(
        lines, exact_duplicates.select(*_LINE_KEYS), _LINE_KEYS, "anti"
    )
    segments = distinct_lines.select(*_LINE_KEYS, F.explode("segments").alias("key"))
    candidates = materialize(_lookup_lines(texts, _filter_duplicate_keys(segments)))
    return exact_duplicates.unionByName(
        materialize(_find_near_duplicates(candidates, settings.max_edits))
    )


def dedup_lines(docs: DataFrame, settings: LineSettings = LineSettings()) -> DataFrame:
    """Return each document's deduplicated `text`, line counts and removed line numbers.

    A null or empty text counts as one blank line and is returned as an empty string.
    """
    texts = select_texts(docs)
    cleaned = _with_remaining_text(texts, find_repeated_lines(docs, settings))
    return cleaned.select(
        "doc_id",
        F.col("remaining").alias("text"),
        F.size("lines").alias("n_lines"),
        F.size("removed").alias("n_removed"),
        F.col("removed").alias("removed_lines"),
    )


def drop_repeated_lines(
    docs: DataFrame, settings: LineSettings = LineSettings()
) -> DataFrame:
    """Remove duplicate lines from `text`, preserving all other columns.

    Documents left blank by deduplication are dropped. Documents with no duplicate lines, including
    those with null text, are returned unchanged.
    """
    row_struct = F.struct(*map(quoted, docs.columns)).withField(
        "text", F.lit(None).cast("string")
    )
    unique_docs = deduplicate_by_key(docs).select(
        "doc_id", "text", row_struct.alias("row")
    )
    cleaned = _with_remaining_text(unique_docs, find_repeated_lines(docs, settings))
    all_removed = (F.size("removed") > 0) & (
        F.btrim("remaining", F.lit(_WHITESPACE)) == ""
    )
    updated_row = F.col("row").withField("text", F.col("remaining"))
    return cleaned.where(~all_removed).select(updated_row.alias("row")).select("row.*")


def _explode_lines(texts: DataFrame) -> DataFrame:
    exploded = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    return _trim_and_drop_blank_lines(texts.select("doc_id", exploded))


def _lookup_lines(texts: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Look up lines by `doc_id` and `line_no`, grouping keys by document to need only one join."""
    lines_by_doc = materialize(
        line_keys.groupBy("doc_id").agg(F.collect_set("line_no").alias("line_no"))
    )
    split_texts = with_pushdown_barrier(
        join_with_size_check(texts, lines_by_doc, ["doc_id"]),
        "lines",
        F.split("text", "\n"),
    )
    selected = F.transform("line_no", lambda line_no: F.col("lines")[line_no]).alias(
        "line"
    )
    return _trim_and_drop_blank_lines(
        split_texts.select("doc_id", F.inline(F.arrays_zip("line_no", selected)))
    )


def _trim_and_drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Return trimmed, non-blank lines. Trimming scans the whole line, so unpadded lines skip it."""
    line = F.col("line")
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE)
    )
    trimmed_line = F.when(is_padded, F.btrim(line, F.lit(_WHITESPACE))).otherwise(line)
    trimmed = lines.withColumn("line", trimmed_line)
    return trimmed.where(F.col("line") != "").withColumn("length", F.length("line"))


def _with_remaining_text(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add the split `lines`, the `removed` line numbers and the `remaining` text."""
    removed_line_nos = F.sort_array(F.collect_list("line_no")).alias("removed")
    joined = join_with_size_check(
        docs,
        materialize(duplicates.groupBy("doc_id").agg(removed_line_nos)),
        ["doc_id"],
        "left",
    )
    joined = joined.withColumn("removed", F.coalesce("removed", F.array()))
    kept_line_nos = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    rebuilt_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    remaining = F.when(F.size("removed") > 0, rebuilt_text).otherwise(F.col("text"))
    split_texts = with_pushdown_barrier(joined, "lines", F.split("text", "\n"))
    return with_pushdown_barrier(split_texts, "remaining", remaining)


def _filter_duplicate_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose `key` occurs more than once. Only the keys are shuffled to find them."""
    duplicate_keys = df.groupBy("key").count().where("count > 1").select("key")
    return join_with_size_check(df, materialize(duplicate_keys), ["key"], "semi")


def _pair_with_first_occurrence(df: DataFrame, *group_cols: str) -> DataFrame:
    """Join on `key` to the first line of each (`key`, `group_cols`) group, if it is `earlier`."""
    first_lines = df.groupBy("key", *group_cols).agg(
        F.min(F.struct(*_LINE_KEYS)).alias("earlier")
    )
    pairs = join_aggregate(df, first_lines.select("key", "earlier"), ["key"])
    return pairs.where(F.col("earlier") < F.struct(*_LINE_KEYS)).select(
        *_LINE_KEYS, "earlier"
    )


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    return _pair_with_first_occurrence(_filter_duplicate_keys(digests)).withColumn(
        "edits", F.lit(0)
    )


def _segment_keys(line: Column, length: Column, settings: LineSettings) -> Column:
    """Build blocking keys such that any two lines within `max_edits` share at least one.

    If the shorter line is split into k + 1 segments, one must appear unchanged in the other line,
    with its shift bounded by the edits before and after it (Li et al., "Pass-Join", 2011).
    """
    max_edits, keys = settings.max_edits, []
    for length_diff in range(max_edits + 1):
        shorter_len = length - length_diff
        bounds = [
            F.floor(shorter_len / (max_edits + 1) * segment).cast("int")
            for segment in range(max_edits + 1)
        ]
        for segment, (start, stop) in enumerate(
            zip(bounds, [*bounds[1:], shorter_len])
        ):
            keys += [
                F.xxhash64(
                    shorter_len,
                    F.lit(segment),
                    F.substring(line, start + shift + 1, stop - start),
                )
                for shift in range(-segment, segment + 1)
                if abs(length_diff - shift) <= max_edits - segment
            ]
    return F.when(length >= settings.min_chars, F.array_distinct(F.array(*keys)))


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Match each distinct line to the first earlier line within `max_edits`, if there is one.

    Lines that produce a variant by deleting the same positions are equivalent matches for any
    other line with that variant. Only the first is a candidate, which avoids comparing all pairs
    within a bucket.
    """
    variants = materialize(_filter_duplicate_keys(_deletion_variants(lines, max_edits)))
    earlier_lines = lines.select(
        F.struct(*_LINE_KEYS).alias("earlier"), F.col("line").alias("other")
    )
    candidates = _pair_with_first_occurrence(variants, "positions").distinct()
    pairs = candidates.join(lines, _LINE_KEYS).join(earlier_lines, "earlier")
    return (
        _with_edit_distance(pairs, max_edits)
        .where("edits >= 0")
        .groupBy(*_LINE_KEYS)
        .agg(
            F.min("earlier").alias("earlier"),
            F.min_by("edits", "earlier").alias("edits"),
        )
    )


def _deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return each line's distinct deletion variants as a `key` and a hash of deleted `positions`.

    A key is the XOR of the string's (character, position) hashes. A deletion shifts the following
    characters left by one, so suffix XORs give each key in constant time.
    """
    characters = lines.repartition(
        get_parallelism(lines.sparkSession), *_LINE_KEYS
    ).select(*_LINE_KEYS, F.posexplode(F.split("line", "")).alias("at", "character"))
    desc_window = Window.partitionBy(*_LINE_KEYS).orderBy(F.desc("at"))
    suffix_window = desc_window.rowsBetween(Window.unboundedPreceding, 0)
    char_hashes = [
        F.xxhash64("character", F.col("at") - shift) for shift in range(max_edits + 1)
    ]
    suffixes = characters.withColumn(
        "tails", F.array(*(F.bit_xor(h).over(suffix_window) for h in char_hashes))
    )
    suffix_xors = F.col("tails")

    def build_variant(n_deleted: int) -> Column:
        delta = (
            suffix_xors[n_deleted - 1]
            .bitwiseXOR(suffix_xors[n_deleted])
            .bitwiseXOR(char_hashes[n_deleted])
        )
        return F.struct(
            F.col("key").bitwiseXOR(delta).alias("key"),
            F.col("at").alias("last"),
            F.xxhash64("positions", "at").alias("positions"),
        )

    # One pass yields the original line and its single deletions; each extra deletion needs a join.
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    base_cols = {
        "key": F.bit_xor(char_hashes[0]).over(full_window),
        "last": F.lit(None).cast("int"),
        "positions": F.lit(0).cast("long"),
    }
    first_char_variants = F.when(
        F.col("at") == 0, F.array(F.struct(*base_cols), build_variant(1))
    )
    exploded = F.inline(first_char_variants.otherwise(F.array(build_variant(1))))
    frontier = variants = suffixes.withColumns(base_cols).select(*_LINE_KEYS, exploded)
    for n_deleted in range(2, max_edits + 1):
        expanded = frontier.join(suffixes, _LINE_KEYS).where("at > last")
        frontier = expanded.withColumn("variant", build_variant(n_deleted)).select(
            *_LINE_KEYS, "variant.*"
        )
        variants = variants.unionByName(frontier)
    return variants.groupBy(*_LINE_KEYS, "key").agg(
        F.bit_xor("positions").alias("positions")
    )


def _with_edit_distance(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Add `edits`, the edit distance between `line` and `other`, or -1 if it exceeds `max_edits`.

    Spark's `levenshtein` takes quadratic time, so the common prefix and suffix are found by binary
    search and stripped first.
    """

    def extend_prefix(prefix_len: Column, exponent: Column) -> Column:
        next_len = prefix_len + F.pow(2, exponent).cast("int")
        return F.when(
            F.left("line", next_len) == F.left("other", next_len), next_len
        ).otherwise(prefix_len)

    exponents = F.sequence(F.log2("length").cast("int"), F.lit(0))
    for _ in ("start", "end"):
        pairs = with_pushdown_barrier(
            pairs, "equal", F.aggregate(exponents, F.lit(0), extend_prefix)
        ).withColumns(
            {
                name: F.reverse(F.substr(name, F.col("equal") + 1))
                for name in ("line", "other")
            }
        )
    return with_pushdown_barrier(
        pairs, "edits", F.levenshtein("line", "other", max_edits)
    )
