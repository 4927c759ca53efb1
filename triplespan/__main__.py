"""Command line: run one named job over a folder of input tables and write its result.

    python -m triplespan JOB TABLES_DIR OUT_DIR [--format parquet|tsv|json]
    python -m triplespan --list

TABLES_DIR holds ``abstract_lines.parquet``, ``kg_triples.parquet`` and
``context_rows.parquet``.  Intermediate stages go under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster must name a shared file system.

Every run writes a new version inside OUT_DIR and prints its path; a run replaces the one
before it for readers that ask ``triplespan.sources.versions.current``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from triplespan.plans import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        first, *options = inspect.signature(fn).parameters.values()
        if [p.name for p in (first, *options) if p.default is p.empty] == ["spark", "base"] and name not in ("lines", "store", "contexts", "dump"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="triplespan", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "tsv", "json"])
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables or not args.out:
        parser.error("give a job from --list, the tables folder and the output folder")

    from triplespan.session import build_session
    from triplespan.sources.tsv import write_tsv
    from triplespan.sources.versions import publish

    spark = build_session(app=f"triplespan-{args.job}")
    df = getattr(jobs, args.job)(spark, args.tables)

    def write(path: str) -> None:
        if args.format == "tsv":
            write_tsv(df, path)
        else:
            getattr(df.write, args.format)(path)

    print(publish(spark, args.out, write))
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
