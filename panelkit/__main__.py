"""Run one job from the command line (locally or through spark-submit).

    python -m panelkit plans.tiers.cluster_report /data/panel --output /shared/out/tiers.parquet k=4
    spark-submit --py-files panelkit.zip -m panelkit plans.trends.trend_forecast /data/panel

The job is named as ``<module>.<function>`` below ``panelkit``; ``key=value``
arguments become keyword parameters (integers, decimals and comma-separated
lists are converted). The result is written as Parquet to ``--output``, or its
first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from panelkit.session import build_session


def _value(text: str):
    if "," in text:
        return [_value(part) for part in text.split(",") if part]
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def resolve(name: str):
    """The job function ``panelkit.<module>.<function>`` named by ``name``."""
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit("name the job as <module>.<function>, for example plans.tiers.cluster_report")
    job = getattr(importlib.import_module(f"panelkit.{module}"), function, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job {function} in panelkit.{module}")
    return job


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job, write or show its result."""
    parser = argparse.ArgumentParser(prog="panelkit", description="Run one panelkit job.")
    parser.add_argument("job", help="<module>.<function>, e.g. plans.tiers.cluster_report")
    parser.add_argument("data_dir", help="folder holding the input Parquet tables")
    parser.add_argument("params", nargs="*", help="key=value job parameters")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    args = parser.parse_args(argv)
    params = {}
    for item in args.params:
        key, sep, value = item.partition("=")
        if not sep:
            raise SystemExit(f"parameters are key=value, got {item!r}")
        params[key] = _value(value)
    job = resolve(args.job)
    spark = build_session(f"panelkit {args.job}")
    result = job(spark, args.data_dir, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
