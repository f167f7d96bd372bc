"""Command line for the catalog jobs, for use with spark-submit.

    spark-submit --py-files blobcatalog.zip blobcatalog/__main__.py index-build \\
        --catalog s3://bucket/images --existing s3://bucket/ads_index --out s3://bucket/ads_index-v2

Every job writes to a new `--out` path (an existing path is an error) and prints its
outcome counters as one JSON line.  The object store is either a Parquet table of
`(object_key, content)` (`--objects`) or the root URI of a real store (`--store-uri`).
"""

from __future__ import annotations

import argparse
import json

from blobcatalog.session import catalog_session


def _store(spark, args):
    if args.store_uri:
        return args.store_uri
    if args.objects:
        return spark.read.parquet(args.objects)
    raise SystemExit("give --objects or --store-uri")


def _add_store(p):
    p.add_argument("--objects", help="Parquet table of (object_key, content)")
    p.add_argument("--store-uri", help="root URI of the object store")


def _add_range(p):
    p.add_argument("--start", default=None, help="first row key (inclusive); blank is open")
    p.add_argument("--stop", default=None, help="row key to stop before; blank is open")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blobcatalog", description=__doc__.split("\n\n")[0])
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and work tables")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("index-build", help="add the catalog's (ad, image) pairs to an ad index")
    p.add_argument("--catalog", required=True)
    p.add_argument("--existing", default=None, help="earlier index; omit to rebuild")
    p.add_argument("--out", required=True)
    _add_range(p)

    p = sub.add_parser("import", help="fetch payloads from the store into a new catalog snapshot")
    p.add_argument("--catalog", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--ranges", type=int, default=0, help="commit in this many key ranges (resumable)")
    _add_store(p)

    p = sub.add_parser("export", help="write the store's bytes of each row's object as base64 TSV")
    p.add_argument("--catalog", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--files", type=int, default=None, help="number of output files")
    _add_store(p)
    _add_range(p)

    p = sub.add_parser("recover", help="export base64 TSV for rows that lack a payload")
    p.add_argument("--catalog", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--files", type=int, default=None)
    _add_store(p)
    _add_range(p)

    p = sub.add_parser("audit", help="count payloads present, recoverable and without location")
    p.add_argument("--catalog", required=True)
    _add_range(p)

    p = sub.add_parser("merge", help="copy non-empty values of one column from a source table")
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--column", default="meta_mimetype")
    p.add_argument("--out", required=True)

    p = sub.add_parser("backfill-size", help="write payload byte lengths into meta_size")
    p.add_argument("--catalog", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("backfill-mime", help="fill blank MIME types from payload signatures")
    p.add_argument("--catalog", required=True)
    p.add_argument("--out", required=True)
    _add_range(p)

    p = sub.add_parser("apply-log", help="apply the latest value of every logged cell")
    p.add_argument("--catalog", required=True)
    p.add_argument("--log", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--quarantine", default=None)

    p = sub.add_parser("manifest-import", help="fetch every object a text manifest lists")
    p.add_argument("--manifest", required=True, help="text file(s) of location,date_time lines")
    p.add_argument("--out", required=True)
    _add_store(p)
    return parser


def run(args) -> dict:
    from blobcatalog.plans import ad_index, catalog_scans, manifest, merge, payload_formats, put_log, store_sync

    spark = catalog_session("blobcatalog-" + args.job, checkpoint_dir=args.checkpoint_dir)
    read = spark.read.parquet
    if args.job == "index-build":
        existing = read(args.existing) if args.existing else None
        return ad_index.run_index_build(read(args.catalog), existing, args.out, args.start, args.stop).counters
    if args.job == "import":
        if args.ranges:
            return store_sync.run_resumable_import(read(args.catalog), _store(spark, args), args.out,
                                                   n_ranges=args.ranges).counters
        return store_sync.run_payload_import(read(args.catalog), _store(spark, args), args.out).counters
    if args.job == "export":
        return store_sync.export_payloads(read(args.catalog), _store(spark, args), args.out, args.start, args.stop,
                                          num_partitions=args.files).counters
    if args.job == "recover":
        return store_sync.recover_missing(read(args.catalog), _store(spark, args), args.out, args.start, args.stop,
                                          num_partitions=args.files).counters
    if args.job == "audit":
        return {"audit": catalog_scans.audit_missing(read(args.catalog), args.start, args.stop).first().asDict()}
    if args.job == "merge":
        return merge.run_merge_column(read(args.source), read(args.target), args.out, args.column).counters
    if args.job == "backfill-size":
        return payload_formats.run_size_backfill(read(args.catalog), args.out).counters
    if args.job == "backfill-mime":
        return payload_formats.run_mimetype_backfill(read(args.catalog), args.out, args.start, args.stop).counters
    if args.job == "apply-log":
        return put_log.run_put_log_apply(read(args.catalog), read(args.log), args.out, args.quarantine).counters
    if args.job == "manifest-import":
        lines = spark.read.text(args.manifest)
        quarantine = args.out.rstrip("/") + "-quarantine"
        return manifest.run_manifest_import(lines, _store(spark, args), args.out, quarantine).counters
    raise SystemExit(f"unknown job {args.job}")


def main(argv=None) -> None:
    args = build_parser().parse_args(argv)
    print(json.dumps(run(args), sort_keys=True))


if __name__ == "__main__":
    main()
