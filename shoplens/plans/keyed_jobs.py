"""Jobs over the key-value change log ``kv_changes``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import keyed
from shoplens.runtime import table


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "kv_changes")


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return keyed.sorted_set_scores(_log(spark, base_dir).where(F.col("key").startswith("rank:")))


def latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current value of every string key, with the value it replaced."""
    return keyed.latest_state(_log(spark, base_dir))


def live_records(spark: SparkSession, base_dir: str, as_of: str = "2026-03-25 00:00:00") -> DataFrame:
    """String keys alive at ``as_of`` with value and seconds left to live."""
    return keyed.live_records(_log(spark, base_dir), as_of)


def running_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance of each counter after every increment."""
    return keyed.running_counters(_log(spark, base_dir))


def recent_items(spark: SparkSession, base_dir: str, start: int = 0, stop: int = 9) -> DataFrame:
    """Newest-first slice of every list key."""
    return keyed.recent_items(_log(spark, base_dir).where(F.col("key").startswith("recent:")), start, stop)


def group_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current members and size of every set key."""
    return keyed.group_members(_log(spark, base_dir).where(F.col("key").startswith("tags:")))


def compare_groups(
    spark: SparkSession, base_dir: str, pairs: Sequence[tuple[str, str]] | None = None
) -> DataFrame:
    """Intersection, union and difference of set pairs; by default each set key with the next one."""
    members = group_members(spark, base_dir)
    pair_df = keyed.pairs_frame(spark, pairs) if pairs is not None else keyed.next_key_pairs(members)
    return keyed.compare_groups(members, pair_df)


def merge_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest value of every field of every hash key."""
    return keyed.merge_profiles(_log(spark, base_dir).where(F.col("key").startswith("profile:")))


def leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and rank of every member of every sorted set."""
    return keyed.leaderboard(_scores(spark, base_dir))


def leaderboard_top(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ten best members of every sorted set."""
    return keyed.leaderboard_top(_scores(spark, base_dir), n)


def leaderboard_score_range(
    spark: SparkSession, base_dir: str, min_score: float = 0.0, max_score: float = 100.0
) -> DataFrame:
    """Per sorted set, members and members scoring inside [min_score, max_score]."""
    return keyed.score_range_counts(_scores(spark, base_dir), min_score, max_score)
