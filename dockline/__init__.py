"""dockline: a PySpark engine that models a dock-station availability feed.

Station documents arrive as JSON snapshot files. dockline loads them into a
raw table, flattens and pivots each document's property bag into the typed
``base`` table, and derives an availability ``fact`` table and a type-2
station ``dimension`` from it, in batch or with Structured Streaming.

Sub-packages:

* ``dockline.functions``  column expressions (parsing, casting, geometry)
* ``dockline.sources``    table readers, landing-folder scans and listings
* ``dockline.operators``  DataFrame -> DataFrame building blocks
* ``dockline.plans``      named jobs: one function per report or table
* ``dockline.streaming``  Structured Streaming ingest and refresh
"""

__version__ = "0.1.0"
