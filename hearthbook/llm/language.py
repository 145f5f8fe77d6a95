"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a text or a language, ordered by descending
count and then alphabetically. N-grams have one to three characters and are extracted from
lowercased words padded with a space on each side. A text is assigned the language whose profile
has the smallest out-of-place distance to its own.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct

from hearthbook.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    changes,
    unique_counts,
    iter_overlapping_slices,
)
from hearthbook.llm.rows import (
    nest_columns,
    text_bytes,
    deduplicate_columns,
    unnest_with_result,
)
from hearthbook.llm.tasks import Columns, map_chunks, make_text_udf
from hearthbook.llm.text import (
    CHARACTER_BITS,
    SPACE,
    decode_code_points,
    fold_characters,
)
from hearthbook.plans.ranking import top_per_group

UNDETERMINED = "und"

# Profiles are collected to the driver and broadcast, so the number of languages is capped.
MAX_LANGUAGES = 500

# An n-gram is packed into three bit fields, with the first character in the highest and unused
# fields set to zero. The remaining high bits hold the text or language index within a chunk.
_CHARACTER_SHIFTS = (2 * CHARACTER_BITS, CHARACTER_BITS, 0)
_NGRAM_BITS = 3 * CHARACTER_BITS


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's n-grams, most frequent first, and the maximum profile length."""

    ngrams: Mapping[str, Sequence[str]]
    size: int


def learn_profiles(labelled_docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Count the n-grams in ``text`` per ``lang`` and keep the top ``size`` for each language.

    Rows with a null language or no letters are ignored; duplicate rows are counted each time.
    Counts are pre-aggregated before the shuffle, so a dominant language does not cause skew.
    """
    texts = deduplicate_columns(labelled_docs).filter(col("lang").isNotNull())
    texts = texts.select(col("lang").cast("string"), text_bytes().alias("data"))
    partial_counts = map_chunks(
        texts, _count_ngrams_by_language, "lang string, gram bigint, uses bigint"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    top_ngrams = top_per_group(totals, ["lang"], [desc("uses"), "gram"], size)
    ranked_ngrams = sort_array(collect_list(struct("position", "gram")))["gram"]
    profiles = (
        top_ngrams.groupBy("lang")
        .agg(ranked_ngrams)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )
    return LanguageProfiles(
        {lang: list(map(_unpack_ngram, ngrams)) for lang, ngrams in profiles}, size
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and a ``score`` from 0 to 1 to each row.

    An n-gram's out-of-place distance is the difference between its text and language ranks, or the
    profile size if the language lacks it. The score is 1 minus the ratio of the mean distance to
    the profile size. Ties are broken alphabetically. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if there are no profiles. Each row is classified
    independently on its full text, so ids, duplicate rows and other columns have no effect.
    """
    spark = docs.sparkSession
    rank_table = spark.sparkContext.broadcast(_build_rank_table(profiles))
    classify = partial(_classify, sorted(profiles.ngrams), profiles.size)
    classify_udf = make_text_udf(
        spark,
        lambda chunk: classify(*rank_table.value, chunk),
        "lang_pred string, score double",
    )
    return unnest_with_result(
        nest_columns(docs, data=text_bytes()), classify_udf("data")
    )


def _count_ngrams_by_language(chunk: pa.RecordBatch) -> Columns:
    languages = chunk["lang"].dictionary_encode()
    language_ids, ngrams, counts = _count_ngrams(
        chunk["data"], languages.indices.to_numpy()
    )
    return languages.dictionary.take(language_ids), ngrams, counts


def _count_ngrams(
    data: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group; return group ids, packed n-grams and counts, sorted by key."""
    texts = decode_code_points(Ragged.from_arrow(data))
    pad_positions = np.append(texts.bounds, texts.bounds[-1])
    characters = np.insert(fold_characters(texts.values, "LM"), pad_positions, SPACE)
    char_group_ids = np.repeat(group_ids.astype(np.int16), texts.lengths + 1)
    partial_counts = (
        unique_counts(
            _extract_packed_ngrams(characters[segment], char_group_ids[segment])
        )
        for segment in iter_overlapping_slices(
            len(characters), window=len(_CHARACTER_SHIFTS)
        )
    )
    keys, counts = reduce(_merge_counts, partial_counts)
    return keys >> _NGRAM_BITS, keys & (2**_NGRAM_BITS - 1), counts


def _extract_packed_ngrams(characters: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the n-grams starting before the last two characters, packed with their group ids."""
    in_word = characters != SPACE
    code_points = characters.astype(np.int64)
    unigrams = group_ids[: len(code_points) - 2].astype(np.int64) << _NGRAM_BITS
    unigrams |= code_points[:-2] << _CHARACTER_SHIFTS[0]
    bigrams = unigrams | (code_points[1:-1] << _CHARACTER_SHIFTS[1])
    trigrams = bigrams | code_points[2:]
    first_in_word = in_word[:-2]
    second_in_word = in_word[1:-1]
    return np.concatenate(
        [
            unigrams[first_in_word],
            bigrams[first_in_word | second_in_word],
            trigrams[second_in_word],
        ]
    )


def _merge_counts(
    *counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    keys, frequencies = map(np.concatenate, zip(*counts))
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(changes(keys[order]))
    return keys[order[run_starts]], np.add.reduceat(frequencies[order], run_starts)


def _classify(
    languages: list[str],
    size: int,
    known: np.ndarray,
    ranks: np.ndarray,
    chunk: pa.RecordBatch,
) -> Columns:
    n_texts = len(chunk)
    if not languages:
        return [UNDETERMINED] * n_texts, np.zeros(n_texts)
    text_ids, ngrams, counts = _count_ngrams(chunk["data"], np.arange(n_texts))
    is_letter = fold_characters(ngrams >> _CHARACTER_SHIFTS[0], "L") != SPACE
    has_letter = np.bincount(text_ids[is_letter], minlength=n_texts) > 0

    by_frequency = np.argsort((text_ids << 32) - counts, kind="stable")
    ngrams_per_text = np.bincount(text_ids, minlength=n_texts)
    text_ranks = np.arange(len(text_ids)) - lengths_to_bounds(ngrams_per_text)[text_ids]
    in_profile = text_ranks < size
    text_ids = text_ids[in_profile]
    ngrams = ngrams[by_frequency[in_profile]]
    text_ranks = text_ranks[in_profile]

    vocab_ids = np.searchsorted(known, ngrams)
    vocab_ids[known[vocab_ids] != ngrams] = len(known) - 1
    distances = np.empty((len(languages), n_texts))
    for language_id, language_ranks in enumerate(row[vocab_ids] for row in ranks):
        out_of_place = np.where(
            language_ranks < 0, size, np.abs(language_ranks - text_ranks)
        )
        distances[language_id] = np.bincount(text_ids, out_of_place, n_texts)

    scores = 1 - distances.min(axis=0) / (size * np.clip(ngrams_per_text, 1, size))
    predicted_ids = np.where(has_letter, distances.argmin(axis=0), len(languages))
    return pa.array([*languages, UNDETERMINED]).take(predicted_ids), np.where(
        has_letter, scores, 0.0
    )


def _build_rank_table(profiles: LanguageProfiles) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-gram vocabulary and each n-gram's rank per language (-1 if absent).

    The last column is a sentinel, greater than any n-gram, for out-of-vocabulary n-grams.
    """
    packed_profiles = [
        list(map(_pack_ngram, ngrams)) for _, ngrams in sorted(profiles.ngrams.items())
    ]
    vocabulary = np.array(sorted({2**_NGRAM_BITS}.union(*packed_profiles)), np.int64)
    ranks = np.full(
        (len(packed_profiles), len(vocabulary)),
        -1,
        np.min_scalar_type(-profiles.size - 1),
    )
    for language_id, ngrams in enumerate(packed_profiles):
        ranks[language_id, np.searchsorted(vocabulary, ngrams)] = np.arange(len(ngrams))
    return vocabulary, ranks


def _pack_ngram(ngram: str) -> int:
    return sum(
        ord(character) << shift for character, shift in zip(ngram, _CHARACTER_SHIFTS)
    )


def _unpack_ngram(gram: int) -> str:
    return "".join(
        chr((gram >> shift) % 2**CHARACTER_BITS) for shift in _CHARACTER_SHIFTS
    ).rstrip("\0")
