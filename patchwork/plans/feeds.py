"""Shared inputs of the profile jobs: decoded messages and the merged patch feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patchwork.operators.cdc import decode_change
from patchwork.operators.decode import decode_direct
from patchwork.operators.profiles import to_patches, union_patches
from patchwork.sources.topics import change_messages, direct_messages
from patchwork.spec import CAR, ProfileSpec


def decoded_direct(spark: SparkSession, folder: str, spec: ProfileSpec = CAR) -> DataFrame:
    """Every direct message read (copies included), decoded."""
    return decode_direct(direct_messages(spark, folder), spec)


def decoded_changes(spark: SparkSession, folder: str, keep_inserts: bool = False) -> DataFrame:
    """Every car change record read (copies included), decoded."""
    return decode_change(change_messages(spark, folder), CAR, keep_inserts=keep_inserts)


def patches_with_copies(spark: SparkSession, folder: str, keep_inserts: bool = False) -> DataFrame:
    """Valid patches of both feeds, redelivered copies still present. Folds are
    insensitive to copies, so they read this and skip a dedup shuffle."""
    return union_patches(
        to_patches(decoded_direct(spark, folder)),
        to_patches(decoded_changes(spark, folder, keep_inserts)),
    )
