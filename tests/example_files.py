"""Three small synthetic CSV files for tests.

The measurements cover every threshold, the missing-value sentinel, weeks at a year boundary and a
negative reading. One wind record is not hourly, and one has no matching measurement.
"""

from tests.building import write_lines

THRESHOLDS = (
    "item_code,item_name,unit,good,normal,bad,very_bad",
    "1,SO2,ppm,0.02,0.05,0.15,1.0",
    "2,NO2,ppm,0.03,0.06,0.2,2.0",
    "3,O3,ppm,0.03,0.09,0.15,0.5",
    "4,CO,ppm,2.0,9.0,15.0,50.0",
    "5,PM10,µg/m³,30.0,80.0,150.0,600.0",
    "6,PM2.5,µg/m³,15.0,35.0,75.0,500.0",
)
MEASUREMENTS = (
    "date,station,address,latitude,longitude,SO2,NO2,O3,CO,PM10,PM2.5",
    '2017-01-01 00:00,101,"1, Main Street, North",37.5,127.0,0.01,0.02,0.02,1.0,10,10',
    '2017-01-01 01:00,101,"1, Main Street, North",37.5,127.0,0.02,0.03,0.03,2.0,30,15',
    '2017-01-01 02:00,101,"1, Main Street, North",37.5,127.0,-1,-1,-1,-1,-1,-1',
    '2017-01-01 03:00,101,"1, Main Street, North",37.5,127.0,1.0,2.0,0.5,50.0,600,500',
    '2017-12-31 00:00,101,"1, Main Street, North",37.5,127.0,0.04,0.05,0.08,8.0,50,34',
    "2017-01-01 00:00,102,South,37.5,127.1,0.05,0.06,0.09,9.0,80,35",
    "2018-12-31 00:00,102,South,37.5,127.1,0.15,0.2,0.15,15.0,150,75",
    "2017-01-01 01:00,103,West,37.5,126.8,-0.5,0.0,0.0,0.0,700,20",
)
WIND = (
    "location,date,period,avg_dir,avg_speed,max_angle,max_speed",
    "site,2017-01-01 00:00,H,0,1,10,3",
    "site,2017-01-01 01:00,H,90,2,100,4",
    "site,2017-01-01 02:00,H,180,3,190,5",
    "site,2017-01-01 03:00,H,270,4,280,6",
    "site,2017-01-01 00:00,D,45,9,50,12",
    "site,2017-12-31 00:00,H,0,5,10,7",
    "site,2019-06-01 00:00,H,0,6,10,8",
)


def write_example(folder):
    """Write the example CSV files and return their paths, keyed by feed name."""
    feeds = {"measurements": MEASUREMENTS, "thresholds": THRESHOLDS, "wind": WIND}
    return {
        name: write_lines(folder / f"{name}.csv", *lines)
        for name, lines in feeds.items()
    }
