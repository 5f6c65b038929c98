"""Command line entry: ``python -m tessera.cli COMMAND``, where COMMAND is ``search``,
``build-index``, ``search-index`` or ``job``."""

from __future__ import annotations

import argparse
import json
import sys

from tessera.session import build_session, run_folder


def _jobs():
    from tessera.plans import cohort_jobs, news_jobs, scoring_jobs, search_jobs, volume_jobs
    from tessera.streaming import jobs as stream_jobs

    found = {}
    for module in (search_jobs, news_jobs, volume_jobs, cohort_jobs, scoring_jobs, stream_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def _read(spark, path: str, kind: str, fmt: str):
    from tessera.sources.articles import read_article_json
    from tessera.sources.queries import read_query_text
    from tessera.tables import ARTICLE_SCHEMA, QUERY_LINE_SCHEMA

    if fmt == "parquet":
        schema = ARTICLE_SCHEMA if kind == "articles" else QUERY_LINE_SCHEMA
        return spark.read.schema(schema).parquet(path)
    if kind == "articles":
        return read_article_json(spark, path)
    return read_query_text(spark, path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    sub = parser.add_subparsers(dest="command", required=True)

    s = sub.add_parser("search", help="diversified DPH search of a query log over an article feed")
    b = sub.add_parser("build-index", help="analyse an article feed once and write its index")
    i = sub.add_parser("search-index", help="search a query log over an index written by build-index")
    for command in (s, b):
        command.add_argument("--articles", required=True)
        command.add_argument("--articles-format", choices=("parquet", "json"), default="parquet")
    i.add_argument("--index", required=True, help="folder written by build-index")
    for command in (s, i):
        command.add_argument("--queries", required=True)
        command.add_argument("--queries-format", choices=("parquet", "text"), default="parquet")
        command.add_argument("--k", type=int, default=10)
        command.add_argument("--threshold", type=float, default=0.5)
        command.add_argument("--arithmetic", choices=("truncated", "exact"), default="truncated")
    for command in (s, b, i):
        command.add_argument("--out", default=None, help="results folder (default: a new run folder)")
    for command in (s, b):  # an index is searched the way it was built
        command.add_argument("--no-stemming", action="store_true")
        command.add_argument("--stopwords", default=None,
                             help="file with one stopword per line (default: Spark's English list)")

    j = sub.add_parser("job", help="run one named job over a folder of tables")
    j.add_argument("name")
    j.add_argument("--tables", required=True)
    j.add_argument("--show", type=int, default=20)

    for command in (s, b, i, j):
        command.add_argument("--master", default=argparse.SUPPRESS, help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command != "job":
        from tessera.functions.text import read_stopwords
        from tessera.plans import search

        out = args.out or run_folder(spark, args.command)
        settings = search.SearchSettings()
        if args.command != "search-index":
            words = None if args.stopwords is None else read_stopwords(spark, args.stopwords)
            settings = settings.with_(stemming=not args.no_stemming, stopwords=words)
        if args.command == "build-index":
            search.build_index(spark, _read(spark, args.articles, "articles", args.articles_format), out, settings)
            print(json.dumps({"out": out}))
            return 0
        settings = settings.with_(k=args.k, threshold=args.threshold, arithmetic=args.arithmetic)
        queries = _read(spark, args.queries, "queries", args.queries_format)
        if args.command == "search":
            records = _read(spark, args.articles, "articles", args.articles_format)
            hits = search.run_search(spark, records, queries, out, settings)
        else:
            hits = search.search_index(spark, args.index, queries, out, settings)
        print(json.dumps({"out": out, "hits": hits.count()}))
        return 0
    jobs = _jobs()
    if args.name not in jobs:
        print(f"unknown job {args.name!r}; known: {', '.join(sorted(jobs))}", file=sys.stderr)
        return 2
    result = jobs[args.name](spark, args.tables)
    result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
