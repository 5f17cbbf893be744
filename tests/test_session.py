from medlake.session import RECOMMENDED_CONF, fresh_run_dir, shared_dir


def test_run_dirs_live_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = fresh_run_dir(spark, "x"), fresh_run_dir(spark, "x")
    assert a.startswith(base + "/medlake-x-") and b.startswith(base + "/medlake-x-") and a != b


def test_recommended_settings_keep_the_ui_off_and_time_in_utc():
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
