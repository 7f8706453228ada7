"""Run one job and write its result as Parquet.

    python -m retail_panel JOB DATA_DIR OUT_DIR
    spark-submit --py-files retail_panel.zip retail_panel/__main__.py JOB DATA_DIR OUT_DIR

JOB is the name of a job function in ``retail_panel.plans`` (for example
``hierarchy_sales_averages`` or ``sales_submission``); ``--list`` prints
them.  The session's master and settings come from ``spark-submit`` or the
environment.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _plan_modules():
    from retail_panel.plans import enrichment, forecasting, loading, reports, streams
    return (enrichment, reports, forecasting, loading, streams)


def job_names() -> list[str]:
    """Public functions of the plan modules that take (spark, data_dir)."""
    names = set()
    for mod in _plan_modules():
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == mod.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "data_dir"]):
                names.add(name)
    return sorted(names)


def find_job(name: str):
    if name not in job_names():
        raise SystemExit(f"unknown job {name!r}; use --list")
    for mod in _plan_modules():
        if hasattr(mod, name):
            return getattr(mod, name)
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="retail_panel", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_dir and args.out_dir):
        parser.error("JOB, DATA_DIR and OUT_DIR are required")
    from retail_panel.session import build_session
    spark = build_session(app_name=f"retail_panel {args.job}")
    find_job(args.job)(spark, args.data_dir).write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
