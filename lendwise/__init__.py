"""lendwise: lending-portfolio risk analytics on Spark.

The package reads applicant, loan, credit-history and application-form tables,
joins them into a loan portfolio, grades every row with a fixed credit rule,
a points scorecard or an MLlib random forest, and publishes the results as
reports, CSV exports and catalog tables.  Everything is expressed as
DataFrame / SQL / MLlib / Structured Streaming operations so that Catalyst
plans the work and it scales out with the cluster.

Layout:

* ``functions``  - Column -> Column expressions (rule label, ratios, scorecard).
* ``operators``  - DataFrame -> DataFrame building blocks (skew-safe joins,
  portfolio, quality checks, features, forest).
* ``sources``    - typed table readers, CSV snapshots, JDBC, the warehouse.
* ``plans``      - whole queries and batch jobs taking ``(spark, folder)``.
* ``streaming``  - Structured Streaming jobs with checkpointed progress.
"""

__version__ = "0.1.0"
