"""Reports on the loan book over time: repayments to come, and amounts of the last weeks."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lendwise.functions.dates import utc_date, utc_month
from lendwise.functions.ratios import div_half_even
from lendwise.plans.sql_parts import half_even_sql
from lendwise.session import job_folder
from lendwise.sources.register import current_path, enter_path
from lendwise.sources.tables import contents_tag, read_table

# ---------------------------------------------------------------------------
# Repayments


def repayments(loans: DataFrame) -> DataFrame:
    """Amounts lent, instalments due and debt left, for every month until the last loan is repaid.

    A loan is repaid without interest in ``loan_term`` instalments, rounded half
    to even to hundredths, from the month after it was lent; the last one is what
    remains.  Loans without a positive amount and term are left out.

    Instalments are not written out.  A loan changes the sum due each month
    twice, when its instalments begin and when the last one comes, so three
    entries describe it, and tasks add them up per month before the shuffle.
    """
    month = utc_month("applied_at")
    at = F.year(month) * 12 + F.month(month) - 1
    amount, term = F.col("loan_amount") * 100, F.col("loan_term")
    usable = loans.where("loan_amount > 0 AND loan_term > 0").select(
        at.alias("at"), term.alias("term"), amount.alias("cents"), div_half_even(amount, term).alias("part")
    )
    entry = lambda at, lent, change, last: F.struct(
        at.cast("long").alias("at"), lent.alias("lent"), change.alias("change"), last.alias("last")
    )
    none, part = F.lit(0).cast("long"), F.col("part")
    entries = F.array(
        entry(F.col("at"), F.col("cents"), none, none),
        entry(F.col("at") + 1, none, part, none),
        entry(F.col("at") + F.col("term"), none, -part, F.col("cents") - part * (F.col("term") - 1)),
    )
    total = lambda c: F.sum(F.col(c).cast("decimal(30,0)")).alias(c)
    changes = usable.select(F.inline(entries)).groupBy("at").agg(total("lent"), total("change"), total("last"))

    # From here on there is one row a month.
    months = changes.agg(F.min("at").alias("a"), F.max("at").alias("b")).where("a IS NOT NULL")
    every = months.select(F.explode(F.sequence("a", "b")).alias("at")).join(changes, "at", "left").na.fill(0)
    so_far = Window.partitionBy().orderBy("at")
    due = every.withColumn("due", F.sum("change").over(so_far) + F.col("last"))
    money = lambda cents: (cents / 100).cast("decimal(38,2)")
    return due.select(
        F.make_date((F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        (F.col("lent") / 100).cast("long").alias("lent"),
        money(F.col("due")).alias("due"),
        money(F.sum(F.col("lent") - F.col("due")).over(so_far)).alias("balance"),
    )


def repayment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly repayments and remaining debt of the loan book until its last loan is repaid."""
    return repayments(read_table(spark, folder, "loan_details"))


#: Every instalment written out.
REPAYMENT_FORECAST_SQL = f"""
WITH l AS (SELECT date_trunc('month', timezone('UTC', applied_at)) AS month, loan_amount, loan_term,
           {half_even_sql('loan_amount * 100', 'loan_term')} AS part FROM loan_details WHERE loan_amount > 0 AND loan_term > 0),
i AS (SELECT month + to_months(k::INTEGER) AS month,
      CASE WHEN k < loan_term THEN part ELSE loan_amount * 100 - part * (loan_term - 1) END AS cents
      FROM (SELECT *, unnest(range(1, loan_term + 1)) AS k FROM l)),
m AS (SELECT unnest(generate_series((SELECT min(month) FROM l), (SELECT max(month) FROM i), INTERVAL 1 MONTH)) AS month),
s AS (SELECT month, coalesce((SELECT sum(loan_amount) FROM l WHERE l.month = m.month), 0) AS lent,
      coalesce((SELECT sum(cents) FROM i WHERE i.month = m.month), 0) AS cents FROM m)
SELECT CAST(month AS DATE) AS month, CAST(lent AS BIGINT) AS lent, CAST(cents AS DECIMAL(38, 0)) * 0.01::DECIMAL(3, 2) AS due,
CAST(sum(lent * 100 - cents) OVER (ORDER BY month) AS DECIMAL(36, 0)) * 0.01::DECIMAL(3, 2) AS balance FROM s
"""


# ---------------------------------------------------------------------------
# Daily summaries

#: Sizes of the sketches: distinct applicants within about 1 %, ranks of amounts within about 0.3 %.
DISTINCT_BITS, RANK_SIZE = 14, 1000


def daily_summaries(loans: DataFrame) -> DataFrame:
    """Per UTC day of application: the number of loans, and mergeable sketches of their applicants and amounts."""
    return loans.groupBy(utc_date("applied_at").alias("day")).agg(
        F.count("*").alias("loans"),
        F.hll_sketch_agg("applicant_id", F.lit(DISTINCT_BITS)).alias("applicants"),
        F.kll_sketch_agg_bigint("loan_amount", F.lit(RANK_SIZE)).alias("amounts"),
    )


def _merged(summaries: DataFrame, *by: str | Column) -> DataFrame:
    return summaries.groupBy(*by).agg(
        F.sum("loans").alias("loans"),
        F.hll_union_agg("applicants").alias("applicants"),
        F.kll_merge_agg_bigint("amounts").alias("amounts"),
    )


def stored_summaries(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The summaries kept under ``name``, one row a day; None before the first loans were added."""
    path = current_path(spark, f"{root}/register", name)
    return path and spark.read.parquet(path)


def add_loans(spark: SparkSession, root: str, name: str, loans: DataFrame) -> DataFrame:
    """Add new loans to the summaries of their days, however late they come; returns all summaries.

    Only the new loans are read.  The summaries, a few kilobytes a day, are
    written to a new folder and replace the old ones in one step.
    """
    new, old = daily_summaries(loans), stored_summaries(spark, root, name)
    path = f"{root}/{uuid.uuid4().hex}"
    (new if old is None else _merged(old.unionByName(new), "day")).write.parquet(path)
    enter_path(spark, f"{root}/register", name, path)
    return spark.read.parquet(path)


def _described(merged: DataFrame) -> DataFrame:
    """Readable numbers in place of the sketches."""
    filled = F.when(F.kll_sketch_get_n_bigint("amounts") > 0, F.col("amounts"))
    at = lambda q: F.kll_sketch_get_quantile_bigint(filled, F.lit(q))
    return merged.withColumns(
        {
            "loans": F.coalesce("loans", F.lit(0)),
            "applicants": F.coalesce(F.hll_sketch_estimate("applicants"), F.lit(0)),
            "p50": at(0.5),
            "p90": at(0.9),
        }
    ).drop("amounts")


def period_amounts(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """loans, applicants, p50 and p90 of all days from ``first`` to ``last``, from the summaries alone."""
    return _described(_merged(summaries.where(F.col("day").between(F.lit(first), F.lit(last)))))


def trailing_amounts(summaries: DataFrame, days: int = 90) -> DataFrame:
    """``period_amounts`` of the last ``days`` days, for every day from the first to the last with loans."""
    ends = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    every = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    reached = summaries.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    return _described(every.join(_merged(reached, "day"), "day", "left"))


def trailing_loan_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Loans, borrowers and typical amounts of the last 90 days, day by day.

    The loan book is summarised once; later calls answer from the summaries as
    long as its files stay the same.
    """
    root, name = job_folder(spark, "daily_loans"), contents_tag(spark, folder, "loan_details")
    summaries = stored_summaries(spark, root, name) or add_loans(spark, root, name, read_table(spark, folder, "loan_details"))
    return trailing_amounts(summaries)
