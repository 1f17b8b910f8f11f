"""Jobs and reports, each exposed as a named query over a folder of input tables.

A query is a function ``(spark, folder) -> DataFrame`` in a topic's ``queries`` module. Queries that
write output use a new folder under ``spark.checkpoint.dir``; the CLI runs the same jobs against
persistent paths. If a query can be expressed in plain SQL, an equivalent ``<query>.sql`` is stored
alongside it (see :mod:`airtide.plans.sql`).
"""
