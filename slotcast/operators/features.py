"""Feature engineering for matches. Every feature is an array of categorical values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.clock import date_partition_filter
from slotcast.functions.text import translate
from slotcast.operators.bookings import (
    BOOKING_KEYS,
    UNKNOWN,
    involves_team,
    classify_tournament_scope,
)
from slotcast.sources.lookups import Lookups

FEATURES = (
    "vod_type",
    "match_stage",
    "tournament_name",
    "match_type",
    "if_contain_home_team",
    "if_holiday",
    "match_time",
    "if_weekend",
    "tournament_type",
    "teams",
    "continents",
    "teams_tier",
)

CORE_LABELS = (
    "frees_watching_match_rate",
    "subscribers_watching_match_rate",
    "watch_time_per_free_per_match",
    "watch_time_per_subscriber_per_match",
)
LABELS = (*CORE_LABELS, "reach_rate", "preroll_free_sessions", "preroll_sub_sessions")
RATE_LABELS = (
    "frees_watching_match_rate",
    "subscribers_watching_match_rate",
    "reach_rate",
)

KNOCKOUT_STAGES = ("semi-final", "final")
HOME_CONTINENT = "AS"
WORLD_CUP = "world cup"
TIERS = ("tier1", "tier2", "tier3")

# The component features of each feature cross, most significant first.
FEATURE_CROSSES = {
    f"cross_{name}": ("if_contain_home_team", name, "tournament_type")
    for name in ("match_stage", "match_type", "vod_type")
}


def _flag(condition: Column) -> Column:
    return F.when(condition, "1").otherwise("0")


def is_exactly(feature: str, *values: str) -> Column:
    """Check whether a feature is a single-element array holding one of ``values``."""
    return F.col(feature).isin(*(F.lit([value]) for value in values))


def build_features(
    resolved_bookings: DataFrame, lookups: Lookups, home_team: str
) -> DataFrame:
    """Build features for bookings whose teams and content ids are resolved."""
    scope = F.when(
        F.isnotnull("season_name"), classify_tournament_scope(F.col("season_name"))
    )
    is_holiday = F.when(
        F.col("public_holiday").isin("true", "false"), F.col("public_holiday") == "true"
    ).otherwise(date_partition_filter(lookups.by_date("holiday"), "match_date"))

    def resolve_continent(team_col: str) -> Column:
        mapped_continent = F.when(
            ~scope.eqNullSafe("national"),
            translate(F.col(team_col), lookups["continent"]),
        )
        return F.coalesce(mapped_continent, F.lit(HOME_CONTINENT))

    def resolve_tier(tier_col: str) -> Column:
        return F.when(F.col(tier_col).contains("unknown"), "tier1").otherwise(
            F.col(tier_col)
        )

    feature_values = {
        "vod_type": ["tournament_type"],
        "match_stage": ["stage"],
        "tournament_name": ["tournament_name"],
        "match_type": ["match_category"],
        "if_contain_home_team": [
            F.when(involves_team(home_team), "1")
            .when(involves_team(UNKNOWN), UNKNOWN)
            .otherwise("0")
        ],
        "if_holiday": [_flag(is_holiday)],
        "match_time": [(F.col("match_start_hour") / 6).cast("int").cast("string")],
        "if_weekend": [_flag(F.weekday("match_date") >= 5)],
        "tournament_type": [scope],
        "teams": ["team1", "team2"],
        "continents": [resolve_continent("team1"), resolve_continent("team2")],
        "teams_tier": [resolve_tier("tier1"), resolve_tier("tier2")],
        "free_timer": [F.col("svod_free_time_duration").cast("string")],
    }
    return resolved_bookings.select(
        *BOOKING_KEYS,
        "content_id",
        "match_date",
        "finished",
        F.col("season_name").alias("tournament"),
        *(F.array(*values).alias(name) for name, values in feature_values.items()),
    )


def merge_world_cups(matches: DataFrame) -> DataFrame:
    """Normalize all world cups to one tournament name, so a new one shares the training data of earlier ones."""
    merged = F.transform(
        "tournament_name",
        lambda name: F.when(name.contains(WORLD_CUP), WORLD_CUP).otherwise(name),
    )
    return matches.withColumn("tournament_name", merged)


def feature_terms() -> Column:
    """Represent a match as a sorted array of ``feature=value`` terms, ignoring nulls and team order."""
    terms_per_feature = F.zip_with(
        F.lit([f"{name}=" for name in FEATURES]),
        F.array(*FEATURES),
        lambda prefix, values: F.transform(
            values, lambda value: F.concat(prefix, value)
        ),
    )
    return F.sort_array(F.array_compact(F.flatten(F.array_compact(terms_per_feature))))


def explode_feature_values(matches: DataFrame, *keys: str) -> DataFrame:
    """Explode feature arrays to one row per element, with its ``feature``, position (``slot``) and ``value``."""
    feature_map = F.map_from_arrays(F.lit(list(FEATURES)), F.array(*FEATURES))
    return matches.select(
        *keys, F.explode(feature_map).alias("feature", "values")
    ).select(*keys, "feature", F.posexplode("values").alias("slot", "value"))


def unpivot_labels(training: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Unpivot to one ``target`` row per match and ``label``, dropping missing (negative or null) labels."""
    label_map = F.map_from_arrays(F.lit(list(labels)), F.array(*labels))
    id_cols = [name for name in training.columns if name not in labels]
    return training.select(
        *id_cols, F.explode(label_map).alias("label", "target")
    ).filter(F.col("target") >= 0)


def find_unseen_values(upcoming_matches: DataFrame, training: DataFrame) -> DataFrame:
    """Find feature values of upcoming matches that do not occur in the training data."""
    return (
        explode_feature_values(upcoming_matches, *BOOKING_KEYS, "match_date")
        .dropna(subset="value")
        .join(
            explode_feature_values(training).select("feature", "value").distinct(),
            ["feature", "value"],
            "left_anti",
        )
        .groupBy("feature", "value")
        .agg(
            F.count_distinct(*BOOKING_KEYS).alias("matches"),
            F.min("match_date").alias("first_date"),
        )
    )


def build_vocabularies(training: DataFrame) -> DataFrame:
    """Index each feature's values from 1 by descending frequency. Index 0 is reserved for unknown values."""
    frequency_window = Window.partitionBy("feature").orderBy(F.desc("count"), "value")
    return (
        explode_feature_values(merge_world_cups(training))
        .filter(F.col("value") != UNKNOWN)
        .groupBy("feature", "value")
        .count()
        .select(
            "feature", "value", F.row_number().over(frequency_window).alias("index")
        )
    )


def _encode_feature_cross(codes: Column, features: Sequence[str]) -> Column:
    """Encode several single-valued features as one mixed-radix index."""
    index, width = F.lit(0), F.lit(1)
    for feature in features:
        index = index * codes[feature]["width"] + F.get(codes[feature]["indexes"], 0)
        width = width * codes[feature]["width"]
    return F.struct(width.alias("width"), F.array(index).alias("indexes"))


def encode(
    matches: DataFrame, vocabulary: DataFrame, keys: Sequence[str] = BOOKING_KEYS
) -> DataFrame:
    """Encode each match's features and feature crosses as vocabulary ``indexes`` and multi-hot ``counts``."""
    widths = vocabulary.groupBy("feature").agg((F.max("index") + 1).alias("width"))
    ordered_indexes = F.sort_array(F.collect_list(F.struct("slot", "index")))["index"]
    codes = (
        explode_feature_values(merge_world_cups(matches), *keys)
        .join(vocabulary, ["feature", "value"], "left")
        .join(widths, "feature", "left")
        .fillna({"index": 0, "width": 1})
        .repartition(*keys)
        .groupBy(*keys, "feature", "width")
        .agg(ordered_indexes.alias("indexes"))
        .groupBy(*keys)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("feature", F.struct("width", "indexes")))
            ).alias("codes")
        )
    )
    crosses = F.map_from_arrays(
        F.lit(list(FEATURE_CROSSES)),
        F.array(
            *(
                _encode_feature_cross(F.col("codes"), features)
                for features in FEATURE_CROSSES.values()
            )
        ),
    )
    counts = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda slot: F.size(F.filter("indexes", lambda index: index == slot)),
    )
    return (
        codes.select(
            *keys, F.explode(F.map_concat("codes", crosses)).alias("feature", "code")
        )
        .select(*keys, "feature", "code.*")
        .withColumn("counts", counts)
    )


def override_tiers(
    matches: DataFrame, overrides: Mapping[tuple[date, str], str]
) -> DataFrame:
    """Override a team's tier on specific dates, e.g. when it fields a reserve squad."""
    tier_by_key = {f"{day}|{team}": tier for (day, team), tier in overrides.items()}

    def apply_override(tier: Column, slot: Column) -> Column:
        key = F.concat(
            F.col("match_date").cast("string"), F.lit("|"), F.get("teams", slot)
        )
        return F.coalesce(translate(key, tier_by_key), tier)

    return matches.withColumn("teams_tier", F.transform("teams_tier", apply_override))


def with_tree_inputs(matches: DataFrame, training: DataFrame) -> DataFrame:
    """Add the tree model's ``inputs`` map and ``tier_code``, from 0 (both tier 1) to 5 (both tier 3).

    Inputs are the non-zero counts from :func:`encode`, with keys such as ``teams=arvenia`` or
    ``cross_vod_type=17``. ``tier_code`` replaces ``teams_tier``, and a single-valued feature with two
    distinct training values becomes one binary input.
    """
    keyed_matches = matches.withColumn("_kind", F.to_json(F.struct(*FEATURES)))
    vocabulary = build_vocabularies(training)
    binary_feature_flags = (
        explode_feature_values(merge_world_cups(training))
        .groupBy("feature")
        .agg(
            (
                (F.max("slot") == 0)
                & (F.count_distinct(F.nullif("value", F.lit(UNKNOWN))) == 2)
            ).alias("flag")
        )
    )
    input_name = F.concat_ws(
        "=", "feature", F.coalesce("value", F.col("index").cast("string"))
    )
    entry = F.when(
        F.col("flag"),
        F.struct("feature", (F.col("index") == 2).cast("int").alias("count")),
    ).otherwise(
        F.struct(input_name.alias("feature"), F.get("counts", "index").alias("count"))
    )
    inputs = (
        encode(
            keyed_matches.select("_kind", *FEATURES).distinct(), vocabulary, ["_kind"]
        )
        .filter(F.col("feature") != "teams_tier")
        .withColumn("index", F.explode(F.array_distinct(F.array_compact("indexes"))))
        .join(vocabulary, ["feature", "index"], "left")
        .join(binary_feature_flags, "feature", "left")
        .groupBy("_kind")
        .agg(F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("inputs"))
    )
    tier_pairs = F.lit([list(pair) for pair in combinations_with_replacement(TIERS, 2)])
    tier_code = (
        F.nullif(F.array_position(tier_pairs, F.sort_array("teams_tier")), F.lit(0)) - 1
    ).cast("int")
    tier_input = F.create_map(F.lit("tier_code"), tier_code)
    return (
        keyed_matches.join(inputs, "_kind", "left")
        .withColumns(
            {
                "tier_code": tier_code,
                "inputs": F.coalesce(F.map_concat("inputs", tier_input), tier_input),
            }
        )
        .drop("_kind")
    )


def augment_training_data(training: DataFrame) -> DataFrame:
    """Return labelled copies of each match in both team orders, plus copies of knockouts with teams masked.

    Knockout matches are booked before their teams are known, so the training data must cover that case.
    """
    is_knockout = is_exactly("match_stage", *KNOCKOUT_STAGES)
    masks = {
        "if_contain_home_team": [UNKNOWN],
        "teams": [UNKNOWN] * 2,
        "continents": [HOME_CONTINENT] * 2,
    }
    is_ascending = F.col("ordering") == "ascending"
    is_masked = F.col("masked")
    augmented = (
        merge_world_cups(training)
        .withColumn("ordering", F.explode(F.lit(["ascending", "descending"])))
        .withColumns(
            {
                name: F.when(is_ascending, F.sort_array(name)).otherwise(
                    F.sort_array(name, False)
                )
                for name in FEATURES
            }
        )
        .withColumn(
            "masked",
            F.explode(
                F.when(is_knockout, F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .withColumns(
            {
                name: F.when(is_masked, F.lit(mask)).otherwise(F.col(name))
                for name, mask in masks.items()
            }
        )
    )
    return unpivot_labels(augmented)
