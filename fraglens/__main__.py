"""Command line: run the whole study, or one job, on a Spark session.

    python -m fraglens run --alignments reads.parquet --sheet sheet.parquet --out results
    python -m fraglens run --alignments bams/ --format bam --sheet sheet.csv --sheet-format csv --out results
    python -m fraglens job fragment_feature_matrix --data study/ --out results

With spark-submit, pass the same arguments after the module file; the
session comes from the submit configuration.
"""

from __future__ import annotations

import argparse
import sys


def _jobs():
    from fraglens.plans import cohorts, features, publish, quality, reports, selection, upsert
    modules = (features, cohorts, quality, selection, reports, publish, upsert)
    out = {}
    for module in modules:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                out.setdefault(name, fn)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fraglens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="alignments and sample sheet to every published table")
    run.add_argument("--alignments", required=True, help="landed record table (Parquet) or folder of BAM files")
    run.add_argument("--format", default="parquet", choices=["parquet", "bam"])
    run.add_argument("--sheet", required=True, help="sample sheet (Parquet, or CSV with --sheet-format csv)")
    run.add_argument("--sheet-format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--out", required=True, help="output folder; a rerun resumes from finished stages")
    run.add_argument("--replicates", type=int, default=20)
    job = sub.add_parser("job", help="one job over a data folder of study tables")
    job.add_argument("name")
    job.add_argument("--data", required=True, help="folder with aligned_reads.parquet, sample_sheet.parquet, ...")
    job.add_argument("--out", help="output folder for jobs that publish files")
    job.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master when not started by spark-submit")
    args = parser.parse_args(argv)

    from fraglens.session import build_session
    spark = build_session(args.master, shuffle_partitions=None)
    if args.command == "run":
        from fraglens.plans.pipeline import full_run
        manifest = full_run(spark, args.alignments, args.sheet, args.out, args.replicates,
                            alignment_format=args.format, sheet_format=args.sheet_format)
        manifest.show(100, truncate=False)
        return 0
    jobs = _jobs()
    if args.name not in jobs:
        print(f"unknown job {args.name}; known: {', '.join(sorted(jobs))}", file=sys.stderr)
        return 2
    fn = jobs[args.name]
    result = fn(spark, args.data, out_dir=args.out) if args.out else fn(spark, args.data)
    if hasattr(result, "long"):
        result = result.long
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
