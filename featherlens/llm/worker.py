"""What Python workers keep from one task to the next."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType

_NAME = "featherlens_kept_in_worker"


def kept_in_worker(name: str, make: Callable[[], object]):
    """The value that ``make`` gave when a task of this worker first asked for ``name``.

    Task functions come to the workers by value, with new globals for every task, and the package need not be installed
    there. So the values are kept in a module that exists in the worker alone.
    """
    kept = sys.modules.setdefault(_NAME, ModuleType(_NAME)).__dict__
    if name not in kept:
        kept[name] = make()
    return kept[name]
