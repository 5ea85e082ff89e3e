"""Tests for Spark session configuration."""

from kithwork.session import (
    SHUFFLE_PARTITIONS,
    small_shuffle_conf,
    get_shuffle_partitions,
    using_settings,
)


def test_shuffle_partitions_use_config_or_default_parallelism(spark):
    with using_settings(spark, {SHUFFLE_PARTITIONS: "77"}):
        assert get_shuffle_partitions(spark) == 77
        spark.conf.unset(SHUFFLE_PARTITIONS)
        assert get_shuffle_partitions(spark) == spark.sparkContext.defaultParallelism


def test_settings_are_restored_on_exit(spark):
    original_conf = spark.conf.getAll
    with using_settings(
        spark, {SHUFFLE_PARTITIONS: "3", "spark.sql.ansi.enabled": "false"}
    ):
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf


def test_small_shuffle_conf_scales_partitions_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    cases = {
        10: 1,
        cores * 900_000: cores,
        cores * 5_000_000: cores * 5 + 1,
        10**12: 5000,
    }
    with using_settings(spark, {SHUFFLE_PARTITIONS: "5000"}):
        for n_rows, expected_partitions in cases.items():
            with small_shuffle_conf(spark, n_rows):
                assert get_shuffle_partitions(spark) == expected_partitions
