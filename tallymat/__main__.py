"""Command line: ``python -m tallymat <job> <args>``.

Jobs:
  wordcount IN OUT                  word<TAB>count, ordered by word
  histogram-by-word IN OUT          count<TAB>word, ordered by word
  histogram IN OUT [--shards N] [--counts-format parquet|sequence]
                                    OUT/out1 stored counts, OUT/out2 most frequent first
  offsets IN OUT                    offset<TAB>tokens, offsets ordered as text
  multiply IN OUT M N P             row,col,value of A x B
  multiply-tiled IN OUT M N P K L   the same on a K x L grid of output tiles
  generate OUT M N P [SEED]         tag,row,col,value of seeded dense operands

Options before the job name: ``--master URL`` and ``--conf key=value``
(repeatable), for runs outside ``spark-submit``.  ``spark.checkpoint.dir``
must name a folder every executor can reach; the sorted outputs use it.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tallymat.plans import file_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallymat")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("wordcount", "histogram-by-word", "offsets"):
        s = sub.add_parser(name)
        s.add_argument("src")
        s.add_argument("out")
    s = sub.add_parser("histogram")
    s.add_argument("src")
    s.add_argument("out")
    s.add_argument("--shards", type=int, default=None)
    s.add_argument("--counts-format", choices=["parquet", "sequence"], default="parquet")
    s = sub.add_parser("multiply")
    s.add_argument("src")
    s.add_argument("out")
    for d in ("m", "n", "p"):
        s.add_argument(d, type=int)
    s = sub.add_parser("multiply-tiled")
    s.add_argument("src")
    s.add_argument("out")
    for d in ("m", "n", "p", "k", "l"):
        s.add_argument(d, type=int)
    s = sub.add_parser("generate")
    s.add_argument("out")
    for d in ("m", "n", "p"):
        s.add_argument(d, type=int)
    s.add_argument("seed", type=int, nargs="?", default=0)
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"tallymat-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    try:
        if args.job == "wordcount":
            file_jobs.word_count_sorted_by_word(spark, args.src, args.out)
        elif args.job == "histogram-by-word":
            file_jobs.word_histogram_sorted_by_word(spark, args.src, args.out)
        elif args.job == "histogram":
            file_jobs.word_histogram_sorted_by_frequency(spark, args.src, args.out, args.shards, args.counts_format)
        elif args.job == "offsets":
            file_jobs.tokens_by_line_offset_files(spark, args.src, args.out)
        elif args.job == "multiply":
            file_jobs.matrix_multiply_files(spark, args.src, args.out, args.m, args.n, args.p)
        elif args.job == "multiply-tiled":
            file_jobs.matrix_multiply_tiled_files(spark, args.src, args.out, args.m, args.n, args.p, args.k, args.l)
        elif args.job == "generate":
            file_jobs.generate_operand_files(spark, args.out, args.m, args.n, args.p, args.seed)
    except Exception as exc:
        print(f"tallymat {args.job} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
