"""Test config scoping and isolation between callers that share a SparkSession."""

from contextlib import ExitStack

from pyspark.sql import SparkSession

from beaconlake.jobs import adhoc
from beaconlake.session import default_settings

CONFIG_KEY = "spark.sql.files.maxRecordsPerFile"


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as first_stack, ExitStack() as second_stack:
        for stack in (first_stack, second_stack):
            stack.enter_context(default_settings(spark, {CONFIG_KEY: "7"}))
        first_stack.close()
        assert spark.conf.get(CONFIG_KEY) == "7"
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_default_setting_does_not_override_user_config(spark, configure):
    configure(CONFIG_KEY, 3)
    with default_settings(spark, {CONFIG_KEY: "7"}):
        assert spark.conf.get(CONFIG_KEY) == "3"
    assert spark.conf.get(CONFIG_KEY) == "3"


def test_adhoc_query_inherits_config_but_isolates_current_database(
    spark, workspace, configure
):
    configure("spark.sql.ansi.enabled", "false")
    result_df = adhoc.run_query(
        workspace, "SELECT current_database(), current_timezone(), 1 / 0"
    )
    assert result_df.first() == (workspace.database, "UTC", None)
    assert spark.catalog.currentDatabase() == "default"
    assert SparkSession.active().catalog.currentDatabase() == "default"
