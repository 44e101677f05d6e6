"""Small hand-written feeds with known answers (invented readings, not real data)."""

import os

WEATHER_CSV = """city,time,temperature_2m,rain,soil_moisture_0_1cm,rain_units,generationtime_ms,utc_offset_seconds,timezone,timezone_abbreviation,interval
Warsaw,2023-12-28T09:30,1.0,0.0,0.30,mm,0.1,0,GMT,GMT,900
Warsaw,2023-12-29T18:15,2.0,0.5,0.31,mm,0.1,0,GMT,GMT,900
Warsaw,2023-12-29T18:30,3.0,,0.32,mm,0.1,0,GMT,GMT,900
Warsaw,2023-12-29T19:30,5.0,0.25,0.34,mm,0.1,0,GMT,GMT,900
Warsaw,2023-12-30T10:30,-1.0,1.0,0.35,mm,0.1,0,GMT,GMT,900
Warsaw,2023-12-31T12:30,6.0,,0.36,mm,0.1,0,GMT,GMT,900
London,2023-12-29T18:30,9.0,2.0,0.40,mm,0.1,0,GMT,GMT,900
"""

# Epochs: 12-28 09:10, 12-29 18:00:00, 12-29 18:59:59, 12-30 10:05, 12-31 12:45, 12-29 18:00:00.
POLLUTION_CSV = """city,timestamp,aqi,co,o3,pm2_5,pm10,lon,lat
Warsaw,1703754600,1,200.0,40.0,5.0,8.0,21.0,52.2
Warsaw,1703872800,2,210.0,41.0,10.0,20.0,21.0,52.2
Warsaw,1703876399,3,220.0,42.0,15.0,25.0,21.0,52.2
Warsaw,1703930700,4,230.0,43.0,20.0,30.0,21.0,52.2
Warsaw,1704026700,5,240.0,44.0,25.0,35.0,21.0,52.2
Bern,1703872800,1,100.0,30.0,2.0,3.0,7.4,46.9
"""

INCIDENTS_CSV = """id,iconCat,magnitudeOfDelay,start,end,lon,lat,city
a,6,2,2023-12-29T08:00:00Z,2023-12-29T09:00:00Z,21.0,52.2,Warsaw
a,6,3,2023-12-29T08:00:00Z,2023-12-29T09:30:00Z,21.0,52.2,Warsaw
b,6,1,2023-12-30T00:00:00Z,,21.1,52.3,Warsaw
c,12,0,2023-12-29T10:00:00Z,,21.0,52.2,Warsaw
d,0,0,2023-12-28T23:00:00Z,2023-12-29T12:00:00Z,-0.1,51.5,London
e,1,3,2023-12-28T07:00:00Z,,-0.1,51.5,London
e,8,4,2023-12-29T07:00:00Z,,-0.1,51.5,London
f,,0,2023-12-29T11:00:00Z,,7.45,46.95,Bern
"""


def land(folder: str, name: str, text: str) -> str:
    """Write ``text`` as one CSV file in a new feed folder; return the folder."""
    path = os.path.join(folder, name)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return path
