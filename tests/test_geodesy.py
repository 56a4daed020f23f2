"""Test distances against reference geodesics computed by numerical integration."""

import numpy as np
import pytest

from tests.making import INF, NAN
from tillwatch.operators.core.frames import create_local_dataframe
from tillwatch.operators.geodesy import EQUATOR_RADIUS_KM, FLATTENING, with_distance


def measure(spark, pairs) -> list[float | None]:
    df = create_local_dataframe(spark, pairs, "a double, b double, c double, d double")
    return [row.km for row in with_distance(df, "km", ("a", "b"), ("c", "d")).collect()]


def trace_geodesics(
    start_lat: np.ndarray, azimuth: np.ndarray, arc: np.ndarray
) -> tuple[list, np.ndarray]:
    """Integrate geodesics from reduced latitudes; return endpoints (degrees) and lengths (km)."""
    nodes, weights = np.polynomial.legendre.leggauss(24)
    clairaut_constant = np.cos(start_lat) * np.sin(azimuth)
    node_arcs = (
        np.arctan2(np.tan(start_lat), np.cos(azimuth))[:, None]
        + arc[:, None] * (nodes + 1) / 2
    )
    eccentricity_sq = (1 - clairaut_constant**2) * (1 / (1 - FLATTENING) ** 2 - 1)
    length_integrand = (1 - FLATTENING) * np.sqrt(
        1 + eccentricity_sq[:, None] * np.sin(node_arcs) ** 2
    )
    end_lat = np.arcsin(
        np.sin(start_lat) * np.cos(arc)
        + np.cos(start_lat) * np.sin(arc) * np.cos(azimuth)
    )
    end_x = np.cos(start_lat) * np.cos(arc) - np.sin(start_lat) * np.sin(arc) * np.cos(
        azimuth
    )
    delta_lon = np.arctan2(np.sin(arc) * np.sin(azimuth), end_x)
    delta_lon -= (
        FLATTENING
        * clairaut_constant
        * ((2 - FLATTENING) / (1 + length_integrand) @ weights)
        * arc
        / 2
    )
    geodetic_lat1, geodetic_lat2 = (
        np.arctan(np.tan(reduced_lat) / (1 - FLATTENING))
        for reduced_lat in (start_lat, end_lat)
    )
    endpoints = np.degrees(
        [geodetic_lat1, np.full(len(arc), 3.0), geodetic_lat2, delta_lon + 3.0]
    ).T
    return (
        endpoints.tolist(),
        EQUATOR_RADIUS_KM * (length_integrand @ weights) * arc / 2,
    )


def test_distance_is_within_tolerance_from_nearby_to_antipodal_points(spark):
    rng = np.random.default_rng(1)
    short_arcs = 10 ** rng.uniform(-6, 0.3, 2000)
    arc = np.concatenate([short_arcs, np.pi - short_arcs, np.full(200, np.pi)])
    start_lat = rng.uniform(-1.57, 1.57, len(arc)) * rng.choice(
        [0, 0.1, 1, 1], len(arc)
    )
    pairs, expected_km = trace_geodesics(
        start_lat, rng.uniform(0, 2 * np.pi, len(arc)), arc
    )
    np.testing.assert_allclose(measure(spark, pairs), expected_km, rtol=2e-5)


def test_known_distances(spark):
    half_meridian_km = 20003.931
    cases = {
        (12.5, 7.0, 12.5, 7.0): 0.0,
        (90.0, 0.0, -90.0, 0.0): half_meridian_km,
        (0.0, 0.0, 0.0, 180.0): half_meridian_km,
        (0.0, 179.5, 0.0, -179.5): 111.3195,
        (0.0, -179.5, 0.0, 179.5 + 720): 111.3195,
    }
    assert measure(spark, cases) == pytest.approx(list(cases.values()), rel=2e-5)


def test_distance_is_null_for_invalid_coordinates(spark):
    points = [
        (None, 0.0),
        (0.0, None),
        (NAN, 0.0),
        (0.0, NAN),
        (0.0, INF),
        (90.01, 0.0),
    ]
    pairs = [(*point, 1.0, 1.0) for point in points] + [
        (1.0, 1.0, *point) for point in points
    ]
    assert set(measure(spark, pairs)) == {None}
