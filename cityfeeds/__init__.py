"""City feed analytics on Spark.

Weather, air-pollution and traffic-incident feeds land per city. This package
reads them with declared types, normalises incident messages (in batch or as a
stream), joins weather to pollution by city and hour, counts distinct incidents
by category, builds daily aggregates and keeps a last-24-hours view of all
three feeds. Everything is expressed with built-in DataFrame / Spark SQL /
Structured Streaming operations so Catalyst plans, prunes and pushes down.
"""

__version__ = "0.1.0"
