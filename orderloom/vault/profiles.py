"""Views of the user satellite: current profiles, validity ranges, snapshots and city transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.clock import utc_midnight, utc_week
from orderloom.operators.ordered import Timeline
from orderloom.operators.picks import last_per_key
from orderloom.schemas import USER_KEY, VERSION_ORDER
from orderloom.vault.model import Vault, get_latest_versions


def get_current_profiles(vault: Vault) -> DataFrame:
    """Return each user's latest version and version count; ``user_id`` is null without a hub row."""
    latest = get_latest_versions(vault.sat_users, version_count=F.count("*"))
    return latest.join(
        vault.hub_users.select(USER_KEY, "user_id"), USER_KEY, "left"
    ).select(USER_KEY, "user_id", "name", "city", *VERSION_ORDER, "version_count")


def build_validity_ranges(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension: one row per run of identical versions, valid until the next."""
    profile = F.struct("name", "city")
    is_range_start = ~profile.eqNullSafe(F.col("before"))
    with_range_no = (
        Timeline.of(versions, [USER_KEY], VERSION_ORDER)
        .previous(before=profile)
        .running_sum(range_no=is_range_start.cast("long"))
        .rows
    )
    # Duplicate each range's first row into the previous range to supply that range's valid_to.
    closes_previous_range = is_range_start & (F.col("range_no") > 1)
    end_flags = F.when(closes_previous_range, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    is_end = F.col("is_end")
    is_in_range = ~F.col("is_end")
    return (
        with_range_no.withColumn("is_end", F.explode(end_flags))
        .groupBy(USER_KEY, (F.col("range_no") - is_end.cast("long")).alias("range_no"))
        .agg(
            F.max(F.when(is_in_range, F.col("name"))).alias("name"),
            F.max(F.when(is_in_range, F.col("city"))).alias("city"),
            F.min(F.when(is_in_range, F.col("load_date"))).alias("valid_from"),
            F.min(F.when(is_end, F.col("load_date"))).alias("valid_to"),
            F.count_if(is_in_range).alias("version_count"),
        )
    )


def build_weekly_snapshots(vault: Vault) -> DataFrame:
    """Return each user's current version as of the end of every week that has versions.

    Versions are first reduced to one row per user and week, so the window partition and snapshot
    array are bounded by the number of weeks, regardless of account size.
    """
    versions = vault.sat_users.select(
        USER_KEY,
        "city",
        *VERSION_ORDER,
        F.date_add(utc_week("load_date"), 7).alias("week_end"),
    )
    week_ends = sorted(
        row.week_end for row in versions.select("week_end").distinct().collect()
    )
    weekly_versions = last_per_key(versions, [USER_KEY, "week_end"], VERSION_ORDER)
    next_version_week = F.lead("week_end").over(
        Window.partitionBy(USER_KEY).orderBy("week_end")
    )
    snapshot_days = F.filter(
        F.lit(week_ends).cast("array<date>"),
        lambda day: (day >= F.col("week_end"))
        & F.coalesce(day < F.col("until"), F.lit(True)),
    )
    return (
        weekly_versions.withColumn("until", next_version_week)
        .join(vault.hub_users, USER_KEY, "left_semi")
        .withColumn("snapshot_day", F.explode(snapshot_days))
        .select(
            utc_midnight("snapshot_day").alias("snapshot_at"),
            USER_KEY,
            F.col("seq").alias("version_seq"),
            F.col("load_date").alias("version_load_date"),
            "city",
        )
    )


def count_city_transitions(versions: DataFrame) -> DataFrame:
    """Count moves and distinct users per origin and destination city, ignoring null cities."""
    city_history = versions.filter(F.col("city").isNotNull()).select(
        USER_KEY, "city", *VERSION_ORDER
    )
    transitions = (
        Timeline.of(city_history, [USER_KEY], VERSION_ORDER)
        .previous(from_city=F.col("city"))
        .rows
    )
    return (
        transitions.filter(F.col("from_city") != F.col("city"))
        .groupBy("from_city", F.col("city").alias("to_city"))
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct(USER_KEY).alias("user_count"),
        )
    )
