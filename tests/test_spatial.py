"""Check nearest-neighbour imputation and weather event detection against brute-force implementations."""

import datetime as dt
import math
import random

import pytest

from tests.building import collect_sorted_rows, table, weather
from tests.comparing import get_data_dir
from thermogrid.operators import events
from thermogrid.operators.components import connected_components
from thermogrid.operators.temperature_fill import fill_missing_temperatures
from thermogrid.queries.analysis import extreme_weather_events
from thermogrid.sources.stored import create_local_dataframe
from thermogrid.sources.tables import read_table


def city_list(spark, city_coords):
    return table(
        spark,
        "city_list",
        [
            {"city": city, "lat": lat, "lon": lon}
            for city, (lat, lon) in city_coords.items()
        ],
    )


def distance_km(origin, destination) -> float:
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point) for point in (origin, destination)
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(math.sin((lat2 - lat1) / 2) ** 2 + lon_term, 1)))
    )


def find_connected_components(nodes, is_adjacent) -> list[set]:
    unvisited, components = set(nodes), []
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier := {
            node
            for node in unvisited
            if any(is_adjacent(node, visited) for visited in frontier)
        }:
            unvisited -= frontier
            component = component | frontier
        components.append(component)
    return components


@pytest.mark.parametrize(
    ("shortlist", "places_per_cell"), [(3, 4), (1, 1000), (1000, 40)]
)
def test_imputation_finds_nearest_donor_in_dense_and_sparse_areas(
    spark, shortlist, places_per_cell
):
    rng = random.Random(7)
    # Cover a dense cluster, its sparse surroundings, both sides of the antimeridian and the North Pole.
    areas = [
        (40, 0.01, -100, 0.01, 60),
        (40, 6, -100, 6, 80),
        (10, 2, 180, 2, 20),
        (88.5, 1.4, 0, 140, 20),
    ]
    points = [
        (
            lat + rng.uniform(-lat_spread, lat_spread),
            math.remainder(lon + rng.uniform(-lon_spread, lon_spread), 360),
        )
        for lat, lat_spread, lon, lon_spread, count in areas
        for _ in range(count)
    ]
    points += [*points[:9], (-30.0, 9.0), (-30.0, 10.0), (-30.0, 11.0)]
    city_coords = {f"c{i}": point for i, point in enumerate(points)}
    mean_temps = {
        (city, date): rng.choice(
            [None, 999.0, math.nan] + [float(rng.randrange(90))] * valid_weight
        )
        for city in city_coords
        for date, valid_weight in (
            ("2024-01-01", 9),
            ("2024-01-02", 1),
            ("2024-01-03", 0),
        )
    }

    expected = []
    valid_keys = {
        key
        for key, mean in mean_temps.items()
        if mean is not None and -60 <= mean <= 140
    }
    for city, date in sorted(mean_temps.keys() - valid_keys):
        candidates = [
            (round(distance_km(city_coords[city], city_coords[donor]), 9), donor)
            for donor, donor_date in valid_keys
            if donor_date == date
        ]
        km, donor = min(candidates, default=(math.inf, None))
        imputation = (
            (donor, pytest.approx(km, abs=1e-6), mean_temps[donor, date])
            if km <= 300
            else (None, None, None)
        )
        expected.append((city, date, *imputation))

    weather_df = table(
        spark, "raw_weather", [weather(*key, mean) for key, mean in mean_temps.items()]
    )
    cities_df = city_list(spark, city_coords)
    imputed_df = fill_missing_temperatures(
        weather_df, cities_df, shortlist=shortlist, places_per_cell=places_per_cell
    )
    assert collect_sorted_rows(imputed_df) == expected


def test_connected_components_on_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(1000, 1000 + n) for n in range(1, 30)]
        + [(-5, -6), (-6, -5), (7, 7)]
    )
    edges_df = create_local_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], {"a": "bigint", "b": "bigint"}
    )
    nodes_by_component = {}
    for node, component in connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-6, -5],
        list(range(61)),
        list(range(1000, 1030)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def brute_force_events(records: list[dict], city_coords: dict) -> list[tuple]:
    mean_temps = {}
    for record in sorted(records, key=lambda record: record["record_id"]):
        try:
            mean_temps[dt.date.fromisoformat(record["date"]), record["city"]] = record[
                "temp_mean_f"
            ]
        except (TypeError, ValueError):
            continue
    grid_cells = {
        (date, city): (
            10 * (mean >= 80),
            date.toordinal(),
            *map(math.floor, city_coords[city]),
        )
        for (date, city), mean in mean_temps.items()
        if city in city_coords
        and mean is not None
        and (80 <= mean <= 140 or -60 <= mean <= 32)
    }
    event_rows = []
    for component in find_connected_components(
        grid_cells,
        lambda u, v: all(abs(a - b) <= 1 for a, b in zip(grid_cells[u], grid_cells[v])),
    ):
        (start, first_city), (end, _) = min(component), max(component)
        temps = [mean_temps[key] for key in component]
        kind, extreme_temp = (
            ("hot", max(temps)) if temps[0] >= 80 else ("cold", min(temps))
        )
        event_rows.append(
            (
                str(start),
                first_city,
                kind,
                str(end),
                len({city for _, city in component}),
                len(component),
                extreme_temp,
            )
        )
    return sorted(event_rows)


@pytest.mark.parametrize("tile_size", [3, events.TILE_SIZE])
def test_events_are_independent_of_tile_size(spark, tile_size):
    rng = random.Random(3)
    city_coords = {f"c{i}": (rng.uniform(-4, 4), rng.uniform(-4, 4)) for i in range(40)}
    city_coords |= {"west": (0.0, -180.0), "east": (0.0, 179.5)}
    dates = [
        str(dt.date(1969, 12, 24) + dt.timedelta(days=offset)) for offset in range(16)
    ]
    mean_temps = [80.0, 95.5, 140.0, 32.0, -60.0, 140.1, None, math.nan] + [50.0] * 8
    records = [
        weather(
            rng.choice([*city_coords, "unlisted"]),
            rng.choice(dates),
            rng.choice(mean_temps),
            record_id=i,
        )
        for i in range(1500)
    ]
    events_df = events.detect_weather_events(
        table(spark, "raw_weather", records),
        city_list(spark, city_coords),
        tile_size=tile_size,
    )
    assert collect_sorted_rows(events_df) == brute_force_events(records, city_coords)


def test_events_match_brute_force_on_sample_tables(spark):
    data_dir = get_data_dir("sf0.001")
    city_coords = {
        row.city: (row.lat, row.lon)
        for row in read_table(spark, data_dir, "city_list").collect()
    }
    records = read_table(spark, data_dir, "raw_weather").toArrow().to_pylist()
    assert collect_sorted_rows(
        extreme_weather_events(spark, data_dir)
    ) == brute_force_events(records, city_coords)
