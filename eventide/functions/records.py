"""Text renderings of records, as published to topics and text files.

The formats are fixed strings that downstream consumers parse, so they are
built with ``concat`` in the JVM rather than in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.casts import double_text
from eventide.functions.timefmt import minimal_fraction_text


def _text_or_null(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit("null"))


def click_record(user: Column, url: Column, ts_ms: Column) -> Column:
    """Event{user='u', url='./x', timestamp=2024-05-06 00:00:05.25}"""
    return F.concat(F.lit("Event{user='"), _text_or_null(user), F.lit("', url='"),
                    _text_or_null(url), F.lit("', timestamp="),
                    _text_or_null(minimal_fraction_text(ts_ms)), F.lit("}"))


def sensor_record(sensor_id: Column, seconds: Column, temperature: Column) -> Column:
    """SensorReading{id='sensor_1', timestamp=1714953617, temperature=14.4}"""
    return F.concat(F.lit("SensorReading{id='"), _text_or_null(sensor_id),
                    F.lit("', timestamp="), _text_or_null(seconds),
                    F.lit(", temperature="), _text_or_null(double_text(temperature)),
                    F.lit("}"))


def login_record(user: Column, ip: Column, event_type: Column, ts_ms: Column) -> Column:
    """LoginEvent{userId='u', ipAddress='10.0.0.7', eventType='fail', timestamp=1714953617000}"""
    return F.concat(F.lit("LoginEvent{userId='"), _text_or_null(user), F.lit("', ipAddress='"),
                    _text_or_null(ip), F.lit("', eventType='"), _text_or_null(event_type),
                    F.lit("', timestamp="), _text_or_null(ts_ms), F.lit("}"))


def url_count_record(url: Column, count: Column, start_ms: Column, end_ms: Column) -> Column:
    """UrlCountView{url='./x', count=3, startTime=2024-05-06 00:00:00.0, endTime=2024-05-06 00:00:10.0}"""
    return F.concat(F.lit("UrlCountView{url='"), _text_or_null(url), F.lit("', count="),
                    _text_or_null(count), F.lit(", startTime="),
                    _text_or_null(minimal_fraction_text(start_ms)), F.lit(", endTime="),
                    _text_or_null(minimal_fraction_text(end_ms)), F.lit("}"))
