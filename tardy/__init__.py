"""tardy: school-bus delay analytics on Spark.

The library reads ``;``-delimited incident feeds (files, broker topics or JSON
payloads), turns free-text delays into minutes and produces three families of
reports over event-time windows:

* mean delay per area (daily, weekly, monthly),
* the three most frequent delay reasons in the morning and afternoon slots
  (daily, weekly),
* the five companies with the highest weighted delay score (daily, weekly).

Two window profiles are supported: ``fixed`` (24-hour days from 04:00 UTC and
epoch-aligned seven-day weeks from Thursday 04:00 UTC) and ``calendar`` (local
calendar days, Monday weeks and months).  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code runs as a batch job or inside Structured Streaming.
"""

__version__ = "0.1.0"
