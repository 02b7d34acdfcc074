"""Every module imports without a Spark session (no Spark objects are built at import)."""

import os
import pkgutil
import subprocess
import sys

import velomart


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(velomart.__path__, "velomart.")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    subprocess.run([sys.executable, "-c", code], check=True, env=env, timeout=300)
    assert "velomart.plans.snapshots" in names
