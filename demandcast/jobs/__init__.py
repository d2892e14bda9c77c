"""Command-line jobs.  Each module has ``run(spark, ...)`` taking paths as
arguments and a ``main()`` that parses them, e.g.
``python -m demandcast.jobs.aggregate --trips T --grid-spec G --out O``."""
