"""FracMinHash sketches of word shingles (Irber et al., 2022).

A sketch contains every shingle hash in the lowest ``1 / scale`` of the hash range. Its size grows
with the text, and the sketch of an excerpt is a subset of the full text's sketch. This allows
estimating containment between texts of very different lengths, and merging sketches by union.

A text too short to have a hash below the threshold falls back to its minimum hash. Sketching uses
only native column expressions, so it needs neither Python workers nor a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    xxhash64,
)

from hearthbook.functions.binding import let
from hearthbook.llm.rows import nest_columns, deduplicate_columns, unnest_columns

SHINGLE_WORDS = 5
SCALE = 8


def with_fingerprints(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, scale: int = SCALE
) -> DataFrame:
    """Add the ``sketch`` of each full ``text`` and its string form, ``fingerprint``.

    Texts with the same words have the same fingerprint, which is empty for null or blank text.
    Rows are processed independently, so IDs, duplicate rows and other columns have no effect.
    """
    sketched_df = nest_columns(docs, sketch=sketch(col("text"), shingle_size, scale))
    return unnest_columns(
        sketched_df, sketch=col("sketch"), fingerprint=fingerprint(col("sketch"))
    )


def sketch(
    text: Column, shingle_size: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Return the sampled shingle hashes of ``text`` in ascending order.

    Words are split on ASCII whitespace and are case-sensitive. A text with fewer than
    ``shingle_size`` words forms a single shingle.
    """
    if shingle_size < 1:
        raise ValueError(f"a shingle needs at least 1 word, not {shingle_size}")

    def hash_shingles(word_hashes: Column) -> Column:
        first_words = F.slice(
            word_hashes, 1, greatest(size(word_hashes) - shingle_size + 1, lit(1))
        )
        return transform(
            first_words,
            lambda _, i: shiftrightunsigned(
                xxhash64(F.slice(word_hashes, i + 1, shingle_size)), 1
            ),
        )

    words = regexp_extract_all(coalesce(text, lit("")), lit(r"\S+"), 0)
    return downsample_sketch(
        let(transform(words, lambda word: xxhash64(word)), hash_shingles), scale
    )


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample ``hashes``, such as those of a finer sketch, to a sketch at ``scale``."""

    def sample_hashes(all_hashes: Column) -> Column:
        min_hash = array_compact(array(array_min(all_hashes)))
        return sort_array(
            array_union(F.filter(all_hashes, lambda h: _is_sampled(h, scale)), min_hash)
        )

    return let(hashes, sample_hashes)


def merge_sketches(*sketches: Column, scale: int = SCALE) -> Column:
    """Merge several sketches into the sketch of the union of their shingles."""
    return downsample_sketch(concat(*sketches), scale)


def merge_sketches_by_group(
    sketched_df: DataFrame, group_col: str, scale: int = SCALE
) -> DataFrame:
    """Merge the ``sketch`` column per group (e.g. source), returning ``group`` and ``hash`` rows.

    One group can contain most of a corpus, so its hashes stay distributed across tasks. Only
    hashes below the threshold are included, and null is treated as a regular group.
    """
    hashes_df = (
        deduplicate_columns(sketched_df)
        .select(group_col, explode("sketch"))
        .toDF("group", "hash")
    )
    return hashes_df.filter(_is_sampled(col("hash"), scale)).distinct()


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query``'s shingles that also occur in ``reference``, from 0 to 1.

    An empty ``query`` sketch scores 1 if ``reference`` is also empty, and 0 otherwise.
    """
    containment = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(containment, (size(reference) == 0).cast("double"))


def fingerprint(hashes: Column) -> Column:
    """Serialize a sketch as a comma-separated string of hexadecimal hashes."""
    return array_join(transform(hashes, lambda h: F.hex(h)), ",")


def _is_sampled(shingle_hash: Column, scale: int) -> Column:
    if scale < 1:
        raise ValueError(f"scale must be at least 1, not {scale}")
    return shingle_hash <= (2**63 - 1) // scale
