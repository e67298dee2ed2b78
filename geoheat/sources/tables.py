"""The input tables of a data folder, one Parquet file or folder per table.

A data folder holds ``city_lines``, ``dem_lines``, ``layer_cells``,
``survey_boxes`` and ``zoom_levels``, each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoheat.schemas import Zoom

# Folders of a stored table's versions, numbered upwards.
STORED_VERSION = "version-"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def hadoop_folder(spark: SparkSession, path: str):
    """A path and its file system, as Spark itself reaches them."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def stored_versions(spark: SparkSession, path: str, complete: bool = True) -> list[int]:
    """Numbers of a stored table's versions, oldest first: those that were
    written to the end, or with ``complete`` False every one begun."""
    folder, files = hadoop_folder(spark, path)
    if not files.exists(folder):
        return []
    names = [entry.getPath().getName() for entry in files.listStatus(folder)]
    found = [int(n.removeprefix(STORED_VERSION)) for n in names if n.startswith(STORED_VERSION)]
    if complete:
        found = [v for v in found
                 if files.exists(hadoop_folder(spark, f"{version_path(path, v)}/_SUCCESS")[0])]
    return sorted(found)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{STORED_VERSION}{version:08d}"


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table written by ``write_table``; a
    folder of plain Parquet files is read as it is."""
    versions = stored_versions(spark, path)
    return spark.read.parquet(version_path(path, versions[-1]) if versions else path)


def city_lines(spark: SparkSession, root: str) -> DataFrame:
    """World-city text lines: file_name, line_no, line, loaded_at."""
    return read_table(spark, root, "city_lines")


def dem_lines(spark: SparkSession, root: str) -> DataFrame:
    """Elevation text lines: file_name, tile, line_no, line, loaded_at."""
    return read_table(spark, root, "dem_lines")


def layer_cells(spark: SparkSession, root: str) -> DataFrame:
    """Stored map layers as versioned wide-column cells."""
    return read_table(spark, root, "layer_cells")


def census_places(spark: SparkSession, root: str) -> DataFrame:
    """A second list of places: place_id, name, position and population."""
    return read_table(spark, root, "census_places")


def survey_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Areas of interest: box_id, label and four bounds."""
    return read_table(spark, root, "survey_boxes")


def zoom_levels(spark: SparkSession, root: str) -> DataFrame:
    """The grid pyramid: zoom, steps, cells per side and table name."""
    return read_table(spark, root, "zoom_levels")


def zoom_list(zooms: DataFrame) -> list[Zoom]:
    """The zoom parameter table as plan-time constants.

    This is a small parameter table, one row per zoom level.
    """
    rows = (zooms.select("zoom", "lat_step", "lon_step", "n_rows", "n_cols", "table_name")
            .orderBy("zoom").collect())
    return [Zoom(int(r.zoom), float(r.lat_step), float(r.lon_step), int(r.n_rows),
                 int(r.n_cols), r.table_name) for r in rows]


def stream_table(spark: SparkSession, root: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of files arriving under ``<name>.parquet``.

    The table may be one Parquet file or a folder of part files. A glob
    that matches exactly that name lets a file stream source take either:
    a matched folder is listed, a matched file is read.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def stream_folder(spark: SparkSession, folder: str, schema: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file arriving in a folder, read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


# Stored tables of the build jobs by dataset and level: the city levels 0
# (detail rows) to 3, and the elevation zooms.
CITY_LEVEL_TABLES = {0: "cities_all", 1: "cities_country", 2: "cities_region", 3: "cities_city"}


def stored_layer(spark: SparkSession, out: str, dataset: str, level: int) -> DataFrame:
    """A layer stored by the build jobs under ``out``, chosen by dataset
    ('cities' or 'elevation') and level (city level 0 to 3, or zoom)."""
    if dataset == "cities":
        name = CITY_LEVEL_TABLES[level]
    elif dataset == "elevation":
        name = f"elevation_{level}"
    else:
        raise ValueError("dataset must be 'cities' or 'elevation'")
    return read_stored(spark, f"{out.rstrip('/')}/{name}")
