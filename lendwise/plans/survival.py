"""How long borrowers go without a HIGH credit report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lendwise.functions.rules import rule_is_high
from lendwise.plans.sql_parts import RULE_LABEL_SQL
from lendwise.sources.tables import read_sources

_DAY = 86_400_000_000


def followed_borrowers(loans: DataFrame, history: DataFrame) -> DataFrame:
    """applicant_id, ``day`` (how long a borrower was followed) and ``event`` (whether a HIGH report ended it).

    Borrowers are followed from their first loan to their first HIGH report or,
    without one, to the latest report of all.  Those with a HIGH report by then,
    or who start after the end, are left out.  Each table is reduced to one row
    per applicant before the join.
    """
    is_high = rule_is_high(F.col("credit_score"), F.col("previous_defaults"), F.col("debt_to_income_ratio"))
    reported = F.unix_micros("reported_at")
    end = history.agg(F.max(reported)).first()[0]
    starts = loans.where("applicant_id IS NOT NULL").groupBy("applicant_id").agg(F.min(F.unix_micros("applied_at")).alias("start"))
    highs = history.where("applicant_id IS NOT NULL").groupBy("applicant_id").agg(F.min(F.when(is_high, reported)).alias("high"))
    followed = starts.join(highs, "applicant_id").where((F.col("start") <= F.lit(end)) & (F.col("high").isNull() | (F.col("high") > F.col("start"))))
    days = F.floor((F.coalesce("high", F.lit(end)) - F.col("start")) / F.lit(_DAY)).cast("int")
    return followed.select("applicant_id", days.alias("day"), F.col("high").isNotNull().alias("event"))


def survival_curve(followed: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate per day with events: day, at_risk, events and survival.

    ``followed`` has ``day`` and ``event`` per borrower.  It is counted per day
    first, so that the running sums see one row a day.
    """
    daily = followed.groupBy("day").agg(F.count("*").alias("n"), F.count_if("event").alias("events"))
    later = Window.partitionBy().orderBy(F.desc("day"))
    risks = daily.withColumn("at_risk", F.sum("n").over(later)).where("events > 0")
    survival = F.product(1 - F.col("events") / F.col("at_risk")).over(Window.partitionBy().orderBy("day"))
    return risks.select("day", "at_risk", "events", survival.alias("survival"))


def time_to_high_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How likely borrowers are to go a number of days after their first loan without a HIGH credit report."""
    return survival_curve(followed_borrowers(*read_sources(spark, folder, "loan_details", "loan_history")))


TIME_TO_HIGH_RISK_SQL = f"""
WITH s AS (SELECT applicant_id, min(epoch_us(applied_at)) AS start FROM loan_details GROUP BY 1),
h AS (SELECT applicant_id, min(epoch_us(reported_at)) FILTER (WHERE {RULE_LABEL_SQL} = 'HIGH') AS high FROM loan_history GROUP BY 1),
e AS (SELECT max(epoch_us(reported_at)) AS stop FROM loan_history),
f AS (SELECT (coalesce(high, stop) - start) // {_DAY} AS day, high IS NOT NULL AS event FROM s JOIN h USING (applicant_id), e
      WHERE start <= stop AND (high IS NULL OR high > start)),
r AS (SELECT day, count(*) FILTER (event) AS events, (SELECT count(*) FROM f g WHERE g.day >= f.day) AS at_risk FROM f GROUP BY day)
SELECT CAST(day AS INTEGER) AS day, at_risk, events, product(1 - events / at_risk) OVER (ORDER BY day) AS survival FROM r WHERE events > 0
"""
