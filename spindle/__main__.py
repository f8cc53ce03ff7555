"""Command-line entry point: run a job with spark-submit or ``python -m spindle``.

Examples::

    spark-submit --py-files spindle.zip spindle/__main__.py word-count --tables /data/lines --out /out/wc
    python -m spindle kmeans --tables /data/lines --out /out/km --seed-set six
    python -m spindle files-word-count --inputs /in/texts --out /out/wc
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spindle", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("word-count", "inverted-index", "numbered-sort", "numbered-sort-strict", "kmeans", "corpus-export"):
        job = sub.add_parser(name)
        job.add_argument("--tables", required=True, help="folder holding the <table>.parquet line tables")
        job.add_argument("--out", required=True, help="output path (must not exist, except k-means pass folders)")
        if name in ("numbered-sort", "kmeans"):
            job.add_argument("--rejects", help="where invalid lines go (default: <out>-rejects)")
        if name == "kmeans":
            job.add_argument("--seed-set", default="six")
            job.add_argument("--max-iter", type=int, default=5)
    for name in ("files-word-count", "files-inverted-index", "files-numbered-sort"):
        job = sub.add_parser(name)
        job.add_argument("--inputs", required=True, nargs="+")
        job.add_argument("--out", required=True)
    job = sub.add_parser("files-kmeans")
    job.add_argument("--points", required=True, nargs="+")
    job.add_argument("--seeds", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--max-iter", type=int, default=5)
    job.add_argument("--rejects", help="where malformed point lines go (default: they fail the job)")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"spindle {args.job}").getOrCreate()
    from spindle.plans import files, ingest, jobs

    if args.job == "word-count":
        jobs.word_count_job(spark, args.tables, args.out)
    elif args.job == "inverted-index":
        jobs.inverted_index_job(spark, args.tables, args.out)
    elif args.job == "numbered-sort":
        jobs.numbered_sort_job(spark, args.tables, args.out, args.rejects)
    elif args.job == "numbered-sort-strict":
        jobs.numbered_sort_strict(spark, args.tables, args.out)
    elif args.job == "kmeans":
        jobs.kmeans_job(spark, args.tables, args.out, args.rejects, args.seed_set, args.max_iter)
    elif args.job == "corpus-export":
        ingest.corpus_text_export(spark, args.tables, args.out)
    elif args.job == "files-word-count":
        files.word_count_files(spark, args.inputs, args.out)
    elif args.job == "files-inverted-index":
        files.inverted_index_files(spark, args.inputs, args.out)
    elif args.job == "files-numbered-sort":
        files.numbered_sort_files(spark, args.inputs, args.out)
    elif args.job == "files-kmeans":
        run = files.kmeans_files(spark, args.points, args.seeds, args.out, args.max_iter, rejects=args.rejects)
        print("converged" if run.converged else "not converged", f"after {len(run.passes)} passes")
    return 0


if __name__ == "__main__":
    sys.exit(main())
