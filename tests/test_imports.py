"""Every module imports without a running Spark session (no Spark work at import time)."""

from __future__ import annotations

import pkgutil
import subprocess
import sys
from pathlib import Path

import recordclean


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(recordclean.__path__, "recordclean.")]
    code = "import importlib\nfor n in %r:\n    importlib.import_module(n)\n" % names
    root = Path(recordclean.__file__).resolve().parent.parent
    result = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=300)
    assert result.returncode == 0, result.stderr[-2000:]
