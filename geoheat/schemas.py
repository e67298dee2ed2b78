"""Schemas of the inputs and outputs, and the fixed values the map relies on."""

from __future__ import annotations

from dataclasses import dataclass

# Raw text tables as loaded from files.
CITY_LINES_SCHEMA = "file_name string, line_no bigint, line string, loaded_at timestamp"
DEM_LINES_SCHEMA = ("file_name string, tile string, line_no bigint, line string, "
                    "loaded_at timestamp")
LAYER_CELLS_SCHEMA = ("table_name string, row_key string, family string, qualifier string, "
                      "value string, written_at timestamp")

# Positional layout of a city line: Country,City,AccentCity,Region,Population,Latitude,Longitude
CITY_COLUMNS = ("country", "city", "accent_city", "region", "population", "latitude", "longitude")
CITY_SCHEMA = ("country string, city string, accent_city string, region string, "
               "population bigint, latitude double, longitude double")

# Positional layout of an elevation line: latitude,longitude,height
ELEVATION_COLUMNS = ("latitude", "longitude", "height")
ELEVATION_SCHEMA = "latitude double, longitude double, height double"

# The fifth field of a header line.
HEADER_POPULATION = "Population"

# Stored table names and the qualifiers of their cells.
CITY_TABLES = {
    "all": "cities_all",
    "country": "cities_country",
    "region": "cities_region",
    "city": "cities_city",
}
CITY_FAMILY = "layer"
GRID_FAMILY = "grid"
# Qualifier of each layer key in the stored tables: country is 'pays', city is 'ville'
# in the detail table and 'city' in the city layer.
KEY_QUALIFIERS = {"country": "pays", "region": "region", "city": "city"}
ALL_QUALIFIERS = {"country": "pays", "city": "ville", "region": "region",
                  "population": "population", "latitude": "latitude",
                  "longitude": "longitude"}
HEIGHT_QUALIFIER = "hauteur"

# Marker colours for classes 1 to 5, from low to high.
PALETTE = ("#7CF790", "#00FB2A", "#FBC100", "#FB8484", "#F70000")
DEFAULT_CLASSES = 5
DEFAULT_RADIUS_SCALE = 20.0

# Bounds of the map layers: one degree wider than the globe, so 90.5 passes.
CITY_LAT_BOUNDS = (-91.0, 91.0)
CITY_LON_BOUNDS = (-181.0, 181.0)
# Bounds of the elevation grids: strictly inside the globe.
GLOBE_LAT_BOUNDS = (-90.0, 90.0)
GLOBE_LON_BOUNDS = (-180.0, 180.0)


@dataclass(frozen=True)
class Zoom:
    """One level of the elevation grid, with the origin at (-90, -180)."""

    zoom: int
    lat_step: float
    lon_step: float
    n_rows: int
    n_cols: int
    table_name: str


# The finest grid: 128 x 128 cells of 1.40625 by 2.8125 degrees.
ZOOM_1 = Zoom(1, 1.40625, 2.8125, 128, 128, "elevation_1")
