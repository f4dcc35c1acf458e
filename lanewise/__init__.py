"""lanewise: Spark-native analytics for recorded and live vehicle-fleet telemetry.

Observations, snapshots, commands, raw bus captures, road maps and run metadata go
in; DataFrames come out.  Every operator is a plain DataFrame-to-DataFrame function
built on the public Spark API; the ``jobs`` module binds each one to a table folder.
"""

__version__ = "0.1.0"
