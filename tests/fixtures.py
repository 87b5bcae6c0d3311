"""Small invented sensor feeds with every awkward case the ETL must handle.

All rows are made up for the tests.  They cover a duplicate join key
(station 1 at 08:00 has two weather lines), a midnight and month boundary, a
null and a NaN measure, timestamps one second apart, a station that moves
(2), a kept negative reading (3), a station without weather (4) and January
in two different years.
"""

POLLUTION_CSV = """sensor_id,location,lat,lon,timestamp,P1,P2
11,1,42.5,23.25,2023-01-31T08:00:00,40,20
11,1,42.5,23.25,2023-01-31T23:59:59,10,5
11,1,42.5,23.25,2023-02-01T00:00:00,30,12
11,1,42.5,23.25,2023-02-01T06:00:00,99,
21,2,42.75,23.5,2023-01-31T08:00:00,80,50
21,2,42.75,23.5,2023-01-31T09:00:01,500,500
21,2,42.625,23.5,2023-01-31T10:00:00,20,10
31,3,42.0,23.0,2024-01-15T12:00:00,-2,12
31,3,42.0,23.0,2024-01-15T13:00:00,7,7
41,4,42.25,23.75,2024-01-15T12:00:00,900,900
"""

WEATHER_CSV = """sensor_id,location,lat,lon,timestamp,temperature,humidity,pressure
12,1,42.5,23.25,2023-01-31T08:00:00,-4,80,95000
13,1,42.5,23.25,2023-01-31T08:00:00,-2,70,95300
12,1,42.5,23.25,2023-01-31T23:59:59,-6,90,95600
12,1,42.5,23.25,2023-02-01T00:00:00,1,60,95100
12,1,42.5,23.25,2023-02-01T06:00:00,50,1,1
22,2,42.75,23.5,2023-01-31T08:00:00,-8,85,94000
22,2,42.75,23.5,2023-01-31T09:00:00,0,50,94000
22,2,42.625,23.5,2023-01-31T10:00:00,2,55,94200
32,3,42.0,23.0,2024-01-15T12:00:00,5,40,96000
32,3,42.0,23.0,2024-01-15T13:00:00,NaN,40,96000
"""

# Expected daily table: (location, lat, lon, date, PM10, PM2.5, temperature,
# humidity, pressure, year, month).  The first PM10 is 30, not 25: the
# duplicate weather key counts the 08:00 reading twice.
EXPECTED_DAILY = [
    (1, 42.5, 23.25, "2023-01-31", 30.0, 15.0, -4.0, 80.0, 95300.0, 2023, 1),
    (1, 42.5, 23.25, "2023-02-01", 30.0, 12.0, 1.0, 60.0, 95100.0, 2023, 2),
    (2, 42.625, 23.5, "2023-01-31", 20.0, 10.0, 2.0, 55.0, 94200.0, 2023, 1),
    (2, 42.75, 23.5, "2023-01-31", 80.0, 50.0, -8.0, 85.0, 94000.0, 2023, 1),
    (3, 42.0, 23.0, "2024-01-15", -2.0, 12.0, 5.0, 40.0, 96000.0, 2024, 1),
]


def write_raw_folder(root: str) -> str:
    """Lay the feeds out as a raw folder with the distractions a real one has."""
    import os

    os.makedirs(os.path.join(root, "backup"), exist_ok=True)
    files = {
        "2023_sds011sof.csv": POLLUTION_CSV,
        "2023_bme280sof.csv": WEATHER_CSV,
        "empty_bme280sof.csv": "",
        "notes.txt": "not a feed file\n",
        # a copy one level down must not be read
        os.path.join("backup", "2023_sds011sof.csv"): POLLUTION_CSV,
        # the token is case-sensitive
        "2023_SDS011SOF.csv": POLLUTION_CSV,
    }
    for name, text in files.items():
        with open(os.path.join(root, name), "w") as fh:
            fh.write(text)
    return root
