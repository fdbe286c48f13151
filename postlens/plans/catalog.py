"""Every job by name, for the command line."""

from __future__ import annotations

import inspect

from postlens.plans import batch, streams


def jobs() -> dict:
    """Public functions of the batch and stream job modules taking
    ``(spark, tables_dir)``."""
    out = {}
    for module in (batch, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out
