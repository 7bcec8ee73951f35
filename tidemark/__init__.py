"""Event-stream analytics on PySpark: windows, watermarks, keyed state and routing."""

__version__ = "0.2.0"
