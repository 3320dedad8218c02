"""Session defaults fill gaps only: submitted and caller settings win."""

from __future__ import annotations

import json
import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

_PROBE = """
import json
from visitlog.session import build_session
spark = build_session(master="local[1]", spark__sql__files__maxPartitionBytes="32m")
keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.enabled", "spark.ui.enabled"]
print(json.dumps({k: spark.conf.get(k) for k in keys}))
spark.stop()
"""


def test_submitted_and_caller_settings_are_kept():
    env = dict(os.environ)
    env["PYSPARK_SUBMIT_ARGS"] = "--conf spark.sql.autoBroadcastJoinThreshold=5m pyspark-shell"
    env["PYTHONPATH"] = os.pathsep.join([ROOT, env.get("PYTHONPATH", "")])
    done = subprocess.run(
        [sys.executable, "-c", _PROBE], env=env, capture_output=True, text=True, timeout=300, check=True
    )
    got = json.loads(done.stdout.strip().splitlines()[-1])
    assert got["spark.sql.autoBroadcastJoinThreshold"] == "5m"
    assert got["spark.sql.files.maxPartitionBytes"] == "32m"
    assert got["spark.sql.adaptive.enabled"] == "true"
    assert got["spark.ui.enabled"] == "false"
