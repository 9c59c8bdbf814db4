"""Ready-made jobs over a catalogue folder.

Each job takes ``(spark, folder)`` where ``folder`` holds the catalogue as
Parquet files named after the tables (``artist.parquet``, ...), and returns a
DataFrame. Jobs that store data write under the session's shared checkpoint
folder (see ``graphweave.session``). The parameters the jobs use (search
texts, bounds, limits) are fixed sample questions about the music graph; the
library functions they call take any values.
"""
