"""geoheat: batch and streaming analytics on geographic point data with PySpark.

The library turns raw world-city and elevation text lines into typed rows,
profiles and deduplicates them, and builds the tables behind a heat map:
population layers by country, region and city, elevation grids at several
zoom levels, and map markers with colour classes and radii.

Every operator is a plain function from DataFrame to DataFrame built from
Spark's own expressions, so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
