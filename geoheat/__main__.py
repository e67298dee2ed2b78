"""Command line: run a build job or any query over a data folder.

    python -m geoheat build         --input DATA --output OUT
    python -m geoheat city-layers   --input DATA --output OUT
    python -m geoheat pyramid       --input DATA --output OUT
    python -m geoheat query NAME    --input DATA --output OUT
    python -m geoheat city-layers   --text FILES --output OUT [--encoding iso-8859-1]
    python -m geoheat pyramid       --text FILES --zooms DATA --output OUT

``build`` runs the city layers, the pyramid and both quarantine tables.
``DATA`` holds the input tables as ``<name>.parquet``; ``--text`` reads raw
comma-separated text files instead. Build jobs write their tables under
``OUT``; ``query`` writes the query's rows as Parquet to ``OUT/NAME``,
replacing it.
"""

from __future__ import annotations

import argparse
import inspect

from geoheat.plans import cities, elevation, layers, places, stored, streams, terrain
from geoheat.session import OUTPUT_DIR_CONF, build_session
from geoheat.sinks.files import write_table
from geoheat.sources import tables
from geoheat.sources.text import read_lines


def _query_functions():
    found = {}
    for module in (cities, layers, elevation, places, stored, streams, terrain):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (not name.startswith("_") and fn.__module__ == module.__name__
                    and params[:2] == ["spark", "root"]):
                found[name] = fn
    return found


def build_all(spark, root: str, out: str) -> None:
    """The city layers, the elevation pyramid and both quarantine tables."""
    city_lines = tables.city_lines(spark, root)
    layers.build_city_layers(city_lines, out)
    write_table(cities.reject_city_lines(city_lines), f"{out}/cities_rejected")
    dem_lines = tables.dem_lines(spark, root)
    elevation.build_pyramid(dem_lines, tables.zoom_levels(spark, root), out)
    write_table(elevation.reject_elevation_lines(dem_lines), f"{out}/elevation_rejected")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="geoheat")
    parser.add_argument("job", choices=["build", "city-layers", "pyramid", "query"])
    parser.add_argument("name", nargs="?", help="query name, for 'query'")
    parser.add_argument("--input", help="folder of input tables")
    parser.add_argument("--text", help="raw text file or folder, instead of --input")
    parser.add_argument("--encoding", default=None, help="encoding of --text files")
    parser.add_argument("--zooms", help="folder holding zoom_levels.parquet, for --text")
    parser.add_argument("--output", required=True)
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="a Spark setting, e.g. spark.sql.shuffle.partitions=8000")
    args = parser.parse_args(argv)
    if not (args.input or args.text) or (args.job in ("query", "build") and not args.input):
        parser.error("give --input (or --text for the city-layers or pyramid job)")
    settings = {OUTPUT_DIR_CONF: args.output}
    for item in args.conf:
        key, sep, value = item.partition("=")
        if not sep:
            parser.error(f"--conf needs KEY=VALUE, got {item!r}")
        settings[key] = value
    spark = build_session("geoheat", args.master, settings)
    text = read_lines(spark, args.text, args.encoding) if args.text else None
    if args.job == "build":
        build_all(spark, args.input, args.output)
        tables.read_stored(spark, f"{args.output}/layer_counts").show()
    elif args.job == "city-layers":
        lines = text if text is not None else tables.city_lines(spark, args.input)
        layers.build_city_layers(lines, args.output)
        tables.read_stored(spark, f"{args.output}/layer_counts").show()
    elif args.job == "pyramid":
        lines = text if text is not None else tables.dem_lines(spark, args.input)
        zoom_root = args.zooms or args.input
        if not zoom_root:
            parser.error("the pyramid needs --zooms or --input for its zoom table")
        elevation.build_pyramid(lines, tables.zoom_levels(spark, zoom_root), args.output)
    else:
        queries = _query_functions()
        if args.name not in queries:
            parser.error(f"unknown query; choose from: {', '.join(sorted(queries))}")
        write_table(queries[args.name](spark, args.input), f"{args.output}/{args.name}")


if __name__ == "__main__":
    main()
