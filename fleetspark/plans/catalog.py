"""Look up a named query among the query modules."""

from __future__ import annotations

from fleetspark.plans import modeling, queries, streams

MODULES = (queries, modeling, streams)


def find(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise KeyError(name)
