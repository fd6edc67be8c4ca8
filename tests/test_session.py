"""The shared folder of a session that names none."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

_SCRIPT = """
from pyspark.sql import SparkSession
from markreg.session import checkpointed, shared_dir
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
folder = shared_dir(spark)
assert shared_dir(spark) == folder
assert checkpointed(spark, spark.range(5)).count() == 5
print(folder)
spark.stop()
"""


def test_local_session_without_setting_gets_a_scratch_folder():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="markreg-conf-"), PYTHONPATH=repo)
    done = subprocess.run(
        [sys.executable, "-c", _SCRIPT], env=env, capture_output=True, text=True, timeout=300, check=False
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "markreg-" in done.stdout.strip().splitlines()[-1]
