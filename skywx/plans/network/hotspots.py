"""Detect airfields and approach areas by clustering low-altitude traffic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.geo import has_valid_coordinates, point
from skywx.operators.graphs import connected_components
from skywx.sources.tables import read_table
from skywx.sources.workspace import materialize

BELOW_FT = 3000
CELLS_PER_DEGREE = 32
MIN_CELL_POSITIONS = 3

_CELLS_PER_ROW = 360 * CELLS_PER_DEGREE
# (north, east) offsets to half of a cell's neighbours; the other half are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_hotspots(positions: DataFrame) -> DataFrame:
    """Find connected components of dense low-altitude grid cells, keyed by southernmost, then westernmost cell."""
    y, x = (F.floor(degrees * CELLS_PER_DEGREE) for degrees in point())
    dense_cells = materialize(
        positions.where((F.col("alt_baro") < BELOW_FT) & has_valid_coordinates(point()))
        .groupBy(_encode_cell_id(y, x).alias("node"))
        .agg(F.count("*").alias("positions"), F.sum("alt_baro").alias("altitude_sum"))
        .where(F.col("positions") >= MIN_CELL_POSITIONS)
    )
    y, x = _decode_cell_id(F.col("node"))
    neighbours = F.array(
        *[_encode_cell_id(y + dy, x + dx) for dy, dx in _NEIGHBOUR_OFFSETS]
    )
    edges = dense_cells.select(
        F.col("node").alias("source"), F.explode(neighbours).alias("target")
    ).join(dense_cells.select(F.col("node").alias("target")), "target", "left_semi")
    y, x = _decode_cell_id(F.coalesce("component", "node"))
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(y.cast("int").alias("cell_y"), x.cast("int").alias("cell_x"))
        .agg(
            F.count("*").alias("cells"),
            F.sum("positions").alias("positions"),
            (F.sum("altitude_sum") / F.sum("positions")).alias("mean_alt"),
        )
    )


def low_altitude_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of dense low-altitude traffic in the position archive."""
    return find_hotspots(read_table(spark, data_dir, "aircraft_positions"))


def _encode_cell_id(y: Column, x: Column) -> Column:
    """Encode a grid cell as a row-major id (south to north, west to east), wrapping at the antimeridian."""
    return y * _CELLS_PER_ROW + F.pmod(x + _CELLS_PER_ROW // 2, _CELLS_PER_ROW)


def _decode_cell_id(cell_id: Column) -> tuple[Column, Column]:
    return (
        F.floor(cell_id / _CELLS_PER_ROW),
        F.pmod(cell_id, _CELLS_PER_ROW) - _CELLS_PER_ROW // 2,
    )
