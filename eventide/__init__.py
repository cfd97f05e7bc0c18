"""eventide: PySpark jobs for event-stream analytics on clicks, sensor
readings, logins, user actions and payments, in batch and Structured
Streaming."""
