"""Command line: run the profiling and analysis jobs with ``spark-submit`` or ``python -m tablens``.

    python -m tablens profile-folder FOLDER --catalog datasets.tsv --n 1900 --out OUT
    python -m tablens semantic-folder FOLDER MANIFEST --n 274 --out OUT
    python -m tablens profile-tables DATA_DIR --out OUT
    python -m tablens disparity DATA_DIR --out OUT
    python -m tablens disparity-folder OUTCOMES.tsv.gz LOCATIONS.tsv.gz --out OUT
    python -m tablens map-layers BOUNDARIES.geojson REPORT/A --out OUT

Each command writes its results under ``OUT`` and replaces earlier results there.
"""

from __future__ import annotations

import argparse
import sys
import time

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tablens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)

    f = sub.add_parser("profile-folder", help="generic profile of the gzipped datasets of a folder")
    f.add_argument("folder")
    f.add_argument("--catalog", help="headerless tab-separated file of dataset id and title")
    f.add_argument("--n", type=int, help="profile the n smallest datasets")
    f.add_argument("--skip", nargs="*", default=[], help="dataset ids to leave out")
    f.add_argument("--out", required=True)

    s = sub.add_parser("semantic-folder", help="semantic profile of the extract files named in a manifest")
    s.add_argument("folder")
    s.add_argument("manifest")
    s.add_argument("--n", type=int, help="profile the first n delivered extracts")
    s.add_argument("--out", required=True)

    t = sub.add_parser("profile-tables", help="generic and semantic profiles of the tables of a data folder")
    t.add_argument("data_dir")
    t.add_argument("--out", required=True)

    d = sub.add_parser("disparity", help="graduation-rate disparity report of a data folder")
    d.add_argument("data_dir")
    d.add_argument("--out", required=True)

    e = sub.add_parser("disparity-folder", help="the same report of two tab-separated files with header lines")
    e.add_argument("outcomes")
    e.add_argument("locations")
    e.add_argument("--out", required=True)

    m = sub.add_parser("map-layers", help="postcode boundaries joined to the rates that a disparity report wrote")
    m.add_argument("boundaries")
    m.add_argument("rates")
    m.add_argument("--one-per-line", action="store_true", help="the boundary file has one feature per line")
    m.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tablens {args.command}").getOrCreate()
    start = time.perf_counter()
    from tablens.plans import corpus, disparity, folder, maps, semantic, table_profile
    from tablens.sinks import write_json_lines

    if args.command == "profile-folder":
        folder.profile_folder(spark, args.folder, args.catalog, args.skip, args.n, output_dir=args.out)
    elif args.command == "semantic-folder":
        profile = folder.semantic_profile_folder(spark, args.folder, args.manifest, args.n)
        write_json_lines(semantic.profile_json_records(profile), args.out)
    elif args.command == "profile-tables":
        corpus.profile_corpus(spark, args.data_dir, output_dir=f"{args.out}/corpus")
        semantic.semantic_profile_corpus(spark, args.data_dir, output_dir=f"{args.out}/extracts")
        write_json_lines(table_profile.profile_table(spark, args.data_dir), f"{args.out}/service_requests")
    elif args.command == "disparity":
        disparity.disparity_report(spark, args.data_dir, args.out)
    elif args.command == "disparity-folder":
        disparity.disparity_report_of_files(spark, args.outcomes, args.locations, args.out)
    elif args.command == "map-layers":
        maps.map_layers_of_files(spark, args.boundaries, args.rates, args.out, args.one_per_line)
    print(f"{args.command} finished in {time.perf_counter() - start:.1f} s", file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())
