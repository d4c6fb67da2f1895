"""Make the package's Python functions run on executors that do not have it installed.

Grouped-map and stateful functions are pickled and sent with each task.  By
default a function of an importable module is pickled by reference, which
fails on a worker where ``quarry`` is not installed.  Registering the package
for pickling by value sends the code itself.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def ship_package() -> None:
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules["quarry"])
        _done = True
