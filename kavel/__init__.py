"""kavel: Spark jobs for a sold-homes listing pipeline.

The package turns captured search and detail pages into a link frontier and
open-schema raw records, cleans the Dutch-language records into a typed
``listings`` table with a reject log, loads that table insert-only in batch or
as a stream, and computes the market reports drawn on the dashboard.

Sub-packages:

* ``sources``   - table readers with explicit schemas, message codecs, sinks
* ``functions`` - column expressions (Dutch parsers) and the HTML page reader
* ``operators`` - DataFrame -> DataFrame steps: extract, discover, clean,
                  load, reports, health, profiling, approximate statistics
* ``plans``     - named jobs that read a table folder and run the operators
* ``streaming`` - Structured Streaming forms of the crawler, scraper, writer
"""

__version__ = "0.1.0"
