"""The shared work folder comes from the session's checkpoint setting."""

from velomart.session import run_folder, work_dir


def test_work_dir_is_the_checkpoint_dir(spark):
    folder = work_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert run_folder(spark, "job").startswith(folder + "/velomart/job/")
    assert run_folder(spark, "job") != run_folder(spark, "job")
