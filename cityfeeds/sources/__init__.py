"""Reading the landed feeds and writing results."""

from cityfeeds.sources.feeds import (
    read_city_areas,
    read_incidents,
    read_messages,
    read_pollution,
    read_weather,
    table_path,
)
from cityfeeds.sources.sinks import export_csv, export_json_lines, publish_view

__all__ = [
    "read_city_areas",
    "read_incidents",
    "read_messages",
    "read_pollution",
    "read_weather",
    "table_path",
    "export_csv",
    "export_json_lines",
    "publish_view",
]
