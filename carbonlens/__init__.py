"""carbonlens: territorial emissions statistics as Spark jobs.

The library turns delivered emission cubes, spreadsheet grids, CSV lines and
stored entity-search responses into climate outlooks and published documents
for municipalities, regions and the country.  Every operator is a
DataFrame-to-DataFrame function, so the same code serves a few hundred series
or millions of them.

Subpackages:

* ``sources``    -- fixed-schema readers, header promotion, writers.
* ``functions``  -- column expressions for names and numbers.
* ``operators``  -- fact selection, LAD trends, budgets, indicators, emblems.
* ``plans``      -- composed outlooks, documents and runnable jobs.
* ``streaming``  -- checkpointed streaming ingest of cube deliveries.
"""

__version__ = "0.1.0"
