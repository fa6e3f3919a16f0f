"""DataFrame -> DataFrame building blocks.

* ``joins``     - ``salted_join``: equi-joins that split keys holding a large
  share of rows over several tasks, exactly.
* ``portfolio`` - the applicant x loan x history portfolio, usable and
  quarantined rows, and per-applicant counts for reports that only count.
* ``features``  - the reproducible 80/20 split and frequency codes of
  categories and labels (also from per-applicant counts).
* ``forest``    - fitting, saving, loading and scoring the random-forest model.
"""
