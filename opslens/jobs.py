"""Catalogue of runnable jobs and a command-line runner.

Run a job over a snapshot folder and write its result as a Parquet table::

    python -m opslens current_problems /data/snapshot --out /warehouse/board
    python -m opslens directory_sync_plan /data/snapshot --param run_id=42 \\
        --param audit_path=/warehouse/sync_audit
    python -m opslens entity_upsert /data/snapshot --param table=access_users \\
        --param key=userid --param changes_path=/landing/user_changes

On a cluster, ship the package with ``--py-files`` and submit a two-line
driver that calls ``opslens.jobs.main()``.  ``--param name=value`` passes
keyword arguments to the job (integers are converted; ``name=`` passes None).
Streaming jobs accept ``--param processing_time="5 minutes"`` to keep running
instead of stopping once everything landed is processed.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame

from opslens.plans import (changes, dashboards, directory, inventory, maintenance, problems, requests, streams,
                           templates)
from opslens.session import build_session

_MODULES = [problems, maintenance, inventory, directory, templates, streams, changes,
            dashboards, requests]


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Every public job function of the plan modules, by name."""
    jobs = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") ==
                    module.__name__ and fn.__code__.co_varnames[:2] == ("spark", "base_dir")):
                jobs[name] = fn
    return jobs


def _value(text: str):
    """Integers are converted; an empty value means "not given" (None)."""
    if text == "":
        return None
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="opslens", description="Run one opslens job.")
    parser.add_argument("job", choices=sorted(catalogue()))
    parser.add_argument("base_dir", help="folder holding the snapshot tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], help="name=value job argument")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(app_name=f"opslens-{args.job}")
    result = catalogue()[args.job](spark, args.base_dir, **{k: _value(v) for k, v in params.items()})
    if isinstance(result, DataFrame) and args.out:
        result.write.mode("errorifexists").parquet(args.out)
    elif hasattr(result, "awaitTermination"):
        result.awaitTermination()
