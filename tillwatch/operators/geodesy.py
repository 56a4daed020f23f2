"""Geodesic distances on the WGS-84 ellipsoid, computed with native Spark expressions.

Lambert's formula applies a flattening correction to the great-circle distance between reduced
latitudes. It is accurate to a few parts per million except for nearly antipodal points, where
the geodesic deviates from the great circle towards a pole. An antipodal correction is subtracted
in that case, which keeps the error below 0.002% for every pair of points.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.core.frames import with_pushdown_barrier

Point = tuple[str, str]

ROW_HOME: Point = ("lat", "long")
ACCOUNT_HOME: Point = ("home_lat", "home_long")
MERCHANT: Point = ("merch_lat", "merch_long")

# WGS-84 ellipsoid parameters.
EQUATOR_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

# Each term may reference earlier ones; 1e-300 prevents division by zero. `_near` and `_far` are
# the squared sine and cosine of half the central angle; `_east` and `_north` sum to `_far`.
_LAMBERT_TERMS = {
    "_p": "pow(sin((_beta2 + _beta1) / 2), 2)",
    "_q": "pow(sin((_beta2 - _beta1) / 2), 2)",
    "_near": "_q * (1 - _l) + (1 - _p) * _l",
    "_east": "(1 - _q) * (1 - _l)",
    "_north": "_p * _l + 1e-300",
    "_far": "_east + _north",
    "_angle": "2 * atan2(sqrt(_near), sqrt(_far))",
    "_sine": "2 * sqrt(_near * _far)",
    "_lambert": f"""_angle - {FLATTENING / 2}D * (
        (_angle - _sine) * (_p + 1e-300) * (1 - _q) / _far
        + (_angle + _sine) * (1 - _p) * _q / (_near + 1e-300))""",
}

# Geodesics from a point reconverge within `_reach` of its antipode. The shortest is found by
# solving an astroid equation; the length is stationary there, so one iteration is enough.
_ANTIPODAL_TERMS = {
    "_reach": f"pi() * {FLATTENING}D * (1 - _q)",
    "_guess": "sqrt(4 * _north + pow(greatest(2 * sqrt(_east) - _reach, 0), 2))",
    "_root": "2 * sqrt(_north + _east * pow(_guess / (_reach + _guess), 2))",
    "_saving": """(_reach + _root) / 2 + 2 * _east / (_reach + _root) + 2 * _north / _root
        - 2 * sqrt(_far) - _reach * _north / _far / 2""",
}

# The antipodal correction applies within about 2,500 km of the antipode.
_DISTANCE_SQL = f"{EQUATOR_RADIUS_KM}D * (_lambert - IF(_far < 0.04D, _saving, 0))"


def is_valid_point(point: Point) -> Column:
    """Return whether both coordinates are finite and the latitude is in [-90, 90]; never null."""
    latitude, longitude = (f"abs(try_cast(`{name}` AS DOUBLE))" for name in point)
    return F.expr(f"({latitude} <= 90 AND {longitude} < double('inf')) IS TRUE")


def with_distance(
    df: DataFrame, output_col: str, start: Point, end: Point
) -> DataFrame:
    """Add the distance in km between two (latitude, longitude) column pairs; null if invalid."""
    lat1, long1, lat2, long2 = (
        f"radians(try_cast(`{column}` AS DOUBLE) % 360)" for column in (*start, *end)
    )
    terms = {
        "_beta1": f"atan({1 - FLATTENING}D * tan({lat1}))",
        "_beta2": f"atan({1 - FLATTENING}D * tan({lat2}))",
        "_l": f"pow(sin(({long2} - {long1}) / 2), 2)",
        **_LAMBERT_TERMS,
        **_ANTIPODAL_TERMS,
    }
    with_terms = df.selectExpr(
        "*", *(f"{formula} AS {term}" for term, formula in terms.items())
    )
    distance = F.when(
        is_valid_point(start) & is_valid_point(end), F.expr(_DISTANCE_SQL)
    )
    return with_pushdown_barrier(with_terms, output_col, distance).drop(*terms)
