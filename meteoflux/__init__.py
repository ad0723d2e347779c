"""meteoflux: weather-station temperature analytics on Spark DataFrames.

The package turns wide station files and a JSON message log into monthly
temperature statistics per station (mean, range, lower median and mode), keeps
those statistics current while late or repeated readings arrive, and prepares
chart-ready yearly series per station.

Layout:

* ``functions``  column expressions (calendar keys, JSON codec, number text, rounding)
* ``sources``    readers and writers (wide files, message log, summary text, reports)
* ``operators``  DataFrame -> DataFrame building blocks (statistics, offsets, batches)
* ``plans``      whole batch jobs over the stored tables
* ``streaming``  Structured Streaming jobs (landing, refresh, quiet detection)
"""

__all__ = ["schemas"]
