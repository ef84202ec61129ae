"""thermotide: Spark jobs for Bluetooth thermometer telemetry.

Captured advertisements become bus messages, messages become typed and
located readings, readings feed per-device sliding means, archives and a
served table of each device's trailing temperature.  The same DataFrame
transforms serve historical tables and Structured Streaming.
"""

__version__ = "0.1.0"
