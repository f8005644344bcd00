"""Session settings the jobs depend on, and where scratch state goes."""

from tidewater.session import REQUIRED_CONF, apply_required_conf, checkpoint_root, scratch_path


def test_required_settings_are_applied(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    apply_required_conf(spark)
    for k, v in REQUIRED_CONF.items():
        assert spark.conf.get(k) == v


def test_checkpoint_root_is_read_from_the_session(spark):
    root = checkpoint_root(spark)
    assert spark.sparkContext.getCheckpointDir()
    assert checkpoint_root(spark) == root
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/job-")
