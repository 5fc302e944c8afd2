"""Where jobs write, and how executors get this package's code."""

import os
import zipfile

from kestrel import session


def test_run_folders_are_fresh_and_below_the_checkpoint_dir(spark):
    base = session.checkpoint_base(spark)
    a = session.run_folder(spark, "job")
    b = session.run_folder(spark, "job")
    assert a != b
    assert a.startswith(base + "/kestrel/job/run-")


def test_explicit_output_folder_wins(spark, scratch):
    assert session.run_folder(spark, "job", out=scratch + "/").startswith(scratch + "/job/run-")


def test_package_is_added_once_per_application(spark):
    session.ship_package(spark)
    session.ship_package(spark)
    shipped = [f for f in spark.sparkContext.listFiles if f.endswith("kestrel.zip")]
    assert len(shipped) == 1
    path = shipped[0].removeprefix("file:")
    with zipfile.ZipFile(path) as z:
        names = set(z.namelist())
    assert "kestrel/__init__.py" in names
    assert "kestrel/operators/pointfit.py" in names
    assert not any("__pycache__" in n for n in names)
    assert os.path.isfile(path)
