"""strata: analytics jobs on Spark, from raw tables to evaluated models.

The package is organised as:

* ``sources``   - typed table readers, ingest jobs with quarantine outputs, and
                  a small commit protocol for tables that must survive restarts;
* ``functions`` - column-level building blocks (distribution functions, seeded
                  hash draws, tokenisation);
* ``operators`` - DataFrame-to-DataFrame operators (relational reports, time
                  series, statistics, features, text, regression, clustering,
                  classification, signal processing);
* ``streaming`` - Structured Streaming jobs with checkpointed state;
* ``plans``     - one job per analysis, taking ``(spark, data_dir)`` and
                  returning a DataFrame.
"""

__version__ = "0.1.0"
