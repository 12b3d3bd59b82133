"""sparkcalls: answer parameterised table questions as Spark jobs.

The library turns the questions a chat assistant asks through named functions
(mean price of a neighbourhood, count of a room type, mean trip distance of a
zip code, a taxi fare estimate, a listing page summary) into DataFrame
operators that answer one key or a whole table of keys in one distributed job,
and registers the same logic as typed Spark SQL functions.

Sub-packages:

* ``sources``   -- table, CSV, catalog and page-fetch input and output.
* ``functions`` -- native ``Column`` builders and SQL function registration.
* ``operators`` -- reusable DataFrame operators (latest row per key, ranking,
  skew-safe previous-value lookup, chain resolution, interval lookup, splits).
* ``plans``     -- the named jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of the ingest-side jobs.
"""

__version__ = "0.1.0"
