"""The jobs, each a function of ``(spark, tables_dir)``.

``annual`` (yearly tables), ``summary`` (raw-Region summaries), ``periods``
(month and day grain), ``regional`` (regions matched to weather points),
``reports``, ``models``, ``quality``, ``trusted`` (raw to trusted, upserts),
``ingest`` (weather responses), ``serving`` (validation, catalog, JSON
lookup) and ``zones`` (the whole refresh).  ``sql/`` holds DuckDB statements
that state what the exact jobs return.
"""
