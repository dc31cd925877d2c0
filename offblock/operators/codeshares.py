"""Deduplicate and group codeshares: physical flights sold under several codes, which the KPIs count once per code."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.operators.graph import connected_components
from offblock.operators.skew import skew_safe_join
from offblock.session import materialize

# Rows describe the same physical flight if all of these columns are non-null and equal.
PHYSICAL_FLIGHT_KEY = [
    "scheduled_departure",
    "dep_iata",
    "arr_iata",
    "actual_departure",
    "scheduled_arrival",
    "actual_arrival",
]


def deduplicate_codeshares(base: DataFrame) -> DataFrame:
    """Return one row per physical flight, under its smallest code. Rows with a null key column are not merged."""
    deduplicated = (
        base.filter(_has_complete_key())
        .groupBy(*PHYSICAL_FLIGHT_KEY)
        .agg(F.sort_array(F.collect_list("flight_iata")).alias("flight_codes"))
    )
    incomplete = base.filter(~_has_complete_key()).select(
        *PHYSICAL_FLIGHT_KEY, F.array("flight_iata").alias("flight_codes")
    )
    return deduplicated.unionByName(incomplete).select(
        F.get("flight_codes", 0).alias("flight_iata"),
        *PHYSICAL_FLIGHT_KEY,
        F.array_size("flight_codes").cast("bigint").alias("code_count"),
        "flight_codes",
    )


def codeshare_families(base: DataFrame, min_shared: int = 3) -> DataFrame:
    """Assign each flight code a family: its connected component, linking codes that share ``min_shared`` or more flights.

    Avoids generating every pair of codes on a flight. Codes with identical flight sets are first collapsed into one
    representative. Linking each representative to its flights' smallest codes, and to codes with the same largest
    flights, yields nearly complete components. Candidate pairs are then generated only for codes outside a flight's
    largest component.
    """
    members = _get_codeshare_members(base)
    equivalent_codes = _group_equivalent_codes(members, min_shared)
    members = members.join(
        equivalent_codes.filter(F.col("code") == F.col("twin")), "code", "left_semi"
    )
    members = materialize(_with_flight_summary(members), "codeshares")
    min_code_edges = _find_linked_pairs(
        members.select("code", "leader", "flight"), min_shared
    )
    initial_components = connected_components(
        min_code_edges.union(_group_codes_by_top_flights(members, min_shared))
    )
    edges = initial_components.union(equivalent_codes).union(
        _find_linked_pairs(
            _find_cross_group_flights(members, initial_components, min_shared),
            min_shared,
        )
    )
    components = connected_components(edges).toDF("flight_iata", "family")
    family_sizes = components.groupBy("family").agg(
        (F.count("*") + 1).alias("family_size")
    )
    codes = (
        base.select("flight_iata")
        .distinct()
        .join(components, "flight_iata", "left")
        .withColumn("family", F.coalesce("family", "flight_iata"))
    )
    return skew_safe_join(codes, family_sizes, ["family"], "left").fillna(
        1, "family_size"
    )


def _has_complete_key() -> Column:
    return reduce(
        operator.and_, [F.col(column).isNotNull() for column in PHYSICAL_FLIGHT_KEY]
    )


def _get_codeshare_members(base: DataFrame) -> DataFrame:
    """Return the distinct (``flight``, ``code``) pairs of physical flights that have more than one row."""
    complete_rows = base.filter(_has_complete_key()).select(
        "id", F.col("flight_iata").alias("code"), *PHYSICAL_FLIGHT_KEY
    )
    shared_flights = (
        complete_rows.groupBy(*PHYSICAL_FLIGHT_KEY)
        .agg(F.min("id").alias("flight"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return materialize(
        skew_safe_join(complete_rows, shared_flights, PHYSICAL_FLIGHT_KEY)
        .select("flight", "code")
        .distinct(),
        "codeshares",
    )


def _group_equivalent_codes(members: DataFrame, min_shared: int) -> DataFrame:
    """Map each ``code`` with at least ``min_shared`` flights to ``twin``, the smallest code with the same flight set."""
    digests = [
        F.bit_xor(F.xxhash64(F.lit(seed), "flight")).alias(f"digest_{seed}")
        for seed in range(2)
    ]
    fingerprints = (
        members.groupBy("code")
        .agg(F.count("*").alias("flights"), *digests)
        .filter(F.col("flights") >= min_shared)
    )
    fingerprint_cols = fingerprints.columns[1:]
    representatives = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("code").alias("twin")
    )
    return materialize(
        skew_safe_join(fingerprints, representatives, fingerprint_cols).select(
            "code", "twin"
        ),
        "twins",
    )


def _with_flight_summary(members: DataFrame) -> DataFrame:
    """Add each flight's code count (``size``) and smallest code (``leader``), dropping single-code flights."""
    flight_summary = members.groupBy("flight").agg(
        F.count("*").alias("size"), F.min("code").alias("leader")
    )
    return skew_safe_join(members, flight_summary.filter(F.col("size") > 1), ["flight"])


def _top_flights_by_size(members: DataFrame, limit: int) -> DataFrame:
    size_rank = F.row_number().over(
        Window.partitionBy("code").orderBy(F.desc("size"), "flight")
    )
    return members.withColumn("crowding", size_rank).filter(F.col("crowding") <= limit)


def _group_codes_by_top_flights(members: DataFrame, min_shared: int) -> DataFrame:
    return _group_equivalent_codes(
        _top_flights_by_size(members, min_shared), min_shared
    )


def _find_linked_pairs(shared_flights: DataFrame, min_shared: int) -> DataFrame:
    """Return code pairs that share at least ``min_shared`` flights, given distinct (code, other code, flight) rows."""
    pair_cols = shared_flights.columns[:2]
    return (
        shared_flights.groupBy(*pair_cols)
        .count()
        .filter(F.col("count") >= min_shared)
        .select(*pair_cols)
    )


def _find_cross_group_flights(
    members: DataFrame, components: DataFrame, min_shared: int
) -> DataFrame:
    """Return the flights shared by each candidate pair of codes from different ``components``."""
    # Prefix filtering: two linked codes must share a flight outside the ``min_shared - 1`` largest of either code.
    # Excluding those means an outlier flight with a million unrelated codes generates no candidate pairs.
    excluded = _top_flights_by_size(members, min_shared - 1)
    multi_group = _find_multi_group_flights(
        members.join(excluded, ["flight", "code"], "left_anti"), components
    )

    partners = multi_group.select(
        "flight",
        F.col("code").alias("partner"),
        F.col("family").alias("partner_family"),
    )
    candidates = (
        multi_group.filter("is_stray")
        .join(partners, "flight")
        .filter(F.col("family") != F.col("partner_family"))
    )

    # Add back the excluded flights for the candidate pairs, since they still count toward ``min_shared``.
    both_directions = F.array(F.array("code", "partner"), F.array("partner", "code"))
    pairs = candidates.select(F.explode(both_directions).alias("pair")).distinct()
    excluded_matches = (
        pairs.select(F.get("pair", 0).alias("code"), F.get("pair", 1).alias("partner"))
        .join(excluded, "code")
        .join(
            members.select("flight", F.col("code").alias("partner")),
            ["flight", "partner"],
            "left_semi",
        )
    )
    canonical_cols = [
        F.least("code", "partner").alias("code"),
        F.greatest("code", "partner").alias("partner"),
        "flight",
    ]
    return (
        candidates.select(*canonical_cols)
        .union(excluded_matches.select(*canonical_cols))
        .distinct()
    )


def _find_multi_group_flights(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of flights with several families. ``is_stray`` flags codes outside the flight's largest family."""
    labelled = skew_safe_join(
        members, components.toDF("code", "root"), ["code"], "left"
    ).select("flight", "code", F.coalesce("root", "code").alias("family"))
    largest_families = (
        labelled.groupBy("flight", "family")
        .count()
        .groupBy("flight")
        .agg(
            F.max_by("family", F.struct("count", "family")).alias("largest"),
            F.count("*").alias("families"),
        )
        .filter(F.col("families") > 1)
    )
    is_minority = (F.col("family") != F.col("largest")).alias("is_stray")
    return materialize(
        skew_safe_join(labelled, largest_families, ["flight"]).select(
            *labelled.columns, is_minority
        ),
        "mixed-flights",
    )
