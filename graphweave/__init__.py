"""graphweave: build a property graph from relational tables and query it on Spark.

The library reads a music catalogue (performers, links, tags, notes, credits,
releases and a track-credit feed), shapes it into typed node and edge tables,
stores them, and answers neighbourhood, path and component questions with
DataFrame jobs. Nothing needs a graph database: a graph is a set of DataFrames.

Layout:

* ``sources``   - reading the catalogue with declared schemas, SQL sources.
* ``operators`` - table transforms that shape catalogue rows into nodes and edges.
* ``plans``     - the graph model, building and storing graphs, graph queries.
* ``streaming`` - the track-credit feed read as a stream.
* ``functions`` - small column helpers shared by the above.
* ``jobs``      - ready-made jobs over a catalogue folder, one per report.
"""

__version__ = "0.1.0"
