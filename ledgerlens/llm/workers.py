"""Objects that a Python worker keeps from one task to the next, such as loaded vocabularies."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any

NAME = "_ledgerlens_kept_by_worker"


def kept(key: tuple, make: Callable[[], Any]) -> Any:
    """The object stored under ``key`` in this process, made on first use."""
    store = sys.modules.setdefault(NAME, types.ModuleType(NAME)).__dict__
    if key not in store:
        store[key] = make()
    return store[key]
