"""Finding a job of marketlake.plans by name."""

from __future__ import annotations

import importlib
import pkgutil

import marketlake.plans as plans


def find_job(name: str):
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"marketlake.plans.{info.name}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise LookupError(name)
