"""Entity resolution from raw merchant strings to canonical merchants.

Strings with the same normalized name are treated as one merchant. A truncated or misspelled name is
then merged into its full name. Distinct merchants can have similar names, so a merge requires
evidence: either most households using the name also use the more frequent one, or the name is
truncated and only ever appears through a payment processor.

The prefix before an asterisk is stripped only if it is a processor code: either a known code, or
one that precedes several names which also occur without a prefix.

Typo candidates are found by joining on blocking keys (the ``fragment`` column), which avoids
pairwise comparison. The keys are a name and its single-character deletions, and each name is
matched against the most frequent name for each of its keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    countDistinct,
    desc,
    explode,
    greatest,
    isnotnull,
    left,
    lit,
    nullif,
    regexp_replace,
    sequence,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from hearthbook.functions.names import (
    KNOWN_PROCESSORS,
    normalize_merchant_name,
    extract_star_prefix,
)
from hearthbook.ledger import Ledger
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.lineage import checkpoint
from hearthbook.plans.ranking import first_per_group

# Shorter names often match by chance, so all of their households must also use the other name.
# The minimum number of shared households rises by one for each character below four.
MIN_UNAMBIGUOUS_NAME_LENGTH = 6

# Minimum count and fraction of a prefix's names that must also occur unprefixed to infer that the
# prefix is a processor code.
MIN_PROCESSOR_NAMES = 3
MIN_PROCESSOR_SHARE = 0.2

# A name can only be a typo of one that is at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 4


def merchant_resolution(ledger: Ledger) -> DataFrame:
    """Return one row per raw merchant string with its canonical ``resolved_merchant``.

    The canonical value is the most frequent string for the merchant's full name, preferring those
    without a processor prefix. ``match`` is the match type: ``same``, ``spelling``, ``cut_off`` or
    ``typo``. Transaction counts are included for both the raw string and the resolved merchant.
    """
    usage = _count_merchant_usage(ledger)
    variants = usage.groupBy("merchant", "name", "via_processor").agg(
        F.sum("uses").alias("transaction_count")
    )
    corrected = lookup_join(
        variants, _find_name_corrections(usage), ["name"], "left", spread_by="merchant"
    )
    clustered = checkpoint(
        corrected.withColumn("cluster", coalesce("full_name", "name"))
    )
    sort_key = struct(
        isnotnull("full_name"),
        "via_processor",
        -col("transaction_count"),
        F.length("merchant"),
        "merchant",
    )
    merchants = clustered.groupBy("cluster").agg(
        F.min(sort_key)["merchant"].alias("resolved_merchant"),
        F.sum("transaction_count").alias("merchant_transaction_count"),
    )
    is_canonical = col("merchant") == col("resolved_merchant")
    return lookup_join(clustered, merchants, ["cluster"], spread_by="merchant").select(
        "merchant",
        "resolved_merchant",
        coalesce("match", when(is_canonical, "same").otherwise("spelling")).alias(
            "match"
        ),
        "transaction_count",
        "merchant_transaction_count",
    )


def with_resolved_merchants(ledger: Ledger) -> Ledger:
    """Return the ledger with canonical merchant names, for reports that group by merchant."""
    mapping = merchant_resolution(ledger).select("merchant", "resolved_merchant")
    transactions = (
        lookup_join(
            ledger.transactions,
            mapping,
            ["merchant"],
            "left",
            spread_by="transaction_id",
        )
        .withColumn("merchant", col("resolved_merchant"))
        .select(ledger.transactions.columns)
    )
    return ledger.with_transactions(transactions)


def _count_merchant_usage(ledger: Ledger) -> DataFrame:
    """Count ``uses`` per raw merchant and household, adding ``name`` and ``via_processor``."""
    usage = checkpoint(
        ledger.transactions.filter(isnotnull("merchant"))
        .groupBy("merchant", "household_id")
        .agg(count("*").alias("uses"))
        .withColumn("prefix", extract_star_prefix("merchant"))
    )
    inferred_prefixes = checkpoint(
        _infer_processor_prefixes(usage).withColumn("is_learned", lit(True))
    )
    via_processor = isnotnull("is_learned") | col("prefix").isin(*KNOWN_PROCESSORS)
    normalized = normalize_merchant_name("merchant", col("via_processor"))
    # Fall back to the raw string if it has no alphanumeric characters.
    name = coalesce(nullif(normalized, lit("")), "merchant")
    return checkpoint(
        lookup_join(
            usage, inferred_prefixes, ["prefix"], "left", spread_by="household_id"
        )
        .select(
            "merchant", "household_id", "uses", via_processor.alias("via_processor")
        )
        .withColumn("name", name)
    )


def _infer_processor_prefixes(usage: DataFrame) -> DataFrame:
    variants = usage.select("merchant", "prefix").distinct()
    names = checkpoint(
        variants.select(
            "prefix", normalize_merchant_name("merchant", lit(True)).alias("name")
        ).distinct()
    )
    unprefixed = names.filter(col("prefix") == "").select(
        "name", lit(True).alias("occurs_alone")
    )
    num_matched = count("occurs_alone")
    return (
        lookup_join(
            names.filter(col("prefix") != ""),
            unprefixed,
            ["name"],
            "left",
            spread_by="prefix",
        )
        .groupBy("prefix")
        .agg(num_matched.alias("known"), (num_matched / count("*")).alias("share"))
        .filter(
            (col("known") >= MIN_PROCESSOR_NAMES)
            & (col("share") >= MIN_PROCESSOR_SHARE)
        )
        .select("prefix")
    )


def _find_name_corrections(usage: DataFrame) -> DataFrame:
    """Map each truncated or misspelled name to its ``full_name`` and ``match`` type."""
    name_stats = checkpoint(
        usage.filter(col("name") != "")
        .groupBy("name")
        .agg(
            F.sum("uses").alias("uses"),
            countDistinct("household_id").alias("households"),
            bool_and("via_processor").alias("processor_only"),
        )
    )
    candidates = checkpoint(
        _find_prefix_matches(name_stats).unionByName(_find_typo_matches(name_stats))
    )
    is_truncated = col("match") == "cut_off"
    overlap = zeroifnull("shared_households")
    is_rarer = col("uses") * when(is_truncated, 1).otherwise(
        TYPO_FREQUENCY_RATIO
    ) <= col("full_uses")
    is_unambiguous = F.length("name") >= MIN_UNAMBIGUOUS_NAME_LENGTH
    has_enough_overlap = when(
        is_unambiguous, 2 * overlap >= col("households")
    ).otherwise(overlap >= greatest("households", 5 - F.length("name")))
    is_truncated_by_processor = is_truncated & is_unambiguous & col("processor_only")
    is_valid_match = (is_rarer & has_enough_overlap) | is_truncated_by_processor
    with_overlap = candidates.join(
        _count_shared_households(candidates, usage), ["name", "full_name"], "left"
    )
    accepted = checkpoint(with_overlap.filter(is_valid_match))

    noncanonical_names = accepted.select(col("name").alias("full_name")).distinct()
    canonical_matches = lookup_join(
        accepted, noncanonical_names, ["full_name"], "left_anti", spread_by="name"
    )
    order_by = [overlap.desc(), desc("full_uses"), "full_name", "match"]
    best_matches = first_per_group(canonical_matches, ["name"], order_by)
    return best_matches.select("name", "full_name", "match")


def _full_name_columns() -> list[Column]:
    return [col("name").alias("full_name"), col("uses").alias("full_uses")]


def _find_prefix_matches(name_stats: DataFrame) -> DataFrame:
    """Pair each name with the names that are its proper prefixes, at most one row per character."""
    lengths = sequence(lit(1), F.length("name") - 1)
    prefixes = transform(lengths, lambda length: left("name", length))
    exploded = name_stats.filter(F.length("name") > 1).select(
        *_full_name_columns(), explode(prefixes).alias("name")
    )
    matches = lookup_join(exploded, name_stats, ["name"], spread_by="full_name")
    return matches.withColumn("match", lit("cut_off"))


def _find_typo_matches(name_stats: DataFrame) -> DataFrame:
    """Pair each name with the most frequent name for each single-deletion blocking key."""

    def delete_char(position: Column) -> Column:
        return concat(left("name", position), substr("name", position + 2))

    def extract_digits(name_col: str) -> Column:
        return regexp_replace(name_col, "[^0-9]", "")

    blocking_keys = array_distinct(
        transform(sequence(lit(0), F.length("name")), delete_char)
    )
    exploded = name_stats.withColumn("fragment", explode(blocking_keys))
    most_frequent = checkpoint(
        exploded.groupBy("fragment")
        .agg(F.max(struct("uses", "name")).alias("top"), count("*").alias("names"))
        .filter(col("names") > 1)
        .select("fragment", "top.*")
        .select("fragment", *_full_name_columns())
    )
    return (
        lookup_join(exploded, most_frequent, ["fragment"], spread_by="name")
        .filter(
            (col("name") != col("full_name"))
            & (extract_digits("name") == extract_digits("full_name"))
        )
        .drop("fragment")
        .distinct()
        .withColumn("match", lit("typo"))
    )


def _count_shared_households(candidates: DataFrame, usage: DataFrame) -> DataFrame:
    """Count the households that use both names of each candidate pair."""
    name_households = usage.select("name", "household_id").distinct()
    # A full name has few prefixes and a typo has few corrections, but the reverse fan-out is
    # unbounded. Join households on the bounded side first, then semi-join on the other name.
    is_truncated = col("match") == "cut_off"
    pairs = candidates.select(
        struct("name", "full_name").alias("pair"),
        when(is_truncated, col("full_name")).otherwise(col("name")).alias("name"),
        when(is_truncated, col("name")).otherwise(col("full_name")).alias("other"),
    )
    return (
        lookup_join(
            name_households, pairs, ["name"], spread_by="household_id", census=usage
        )
        .join(
            name_households.withColumnRenamed("name", "other"),
            ["other", "household_id"],
            "left_semi",
        )
        .groupBy("pair.name", "pair.full_name")
        .agg(countDistinct("household_id").alias("shared_households"))
    )
