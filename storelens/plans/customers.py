"""Customer jobs over the raw sources in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import credit, customers
from storelens.plans.sources import Sources
from storelens.sources.tables import stored


def acquisition_cost_run(spark: SparkSession, root: str) -> DataFrame:
    """Store which campaign won which customer; return cost and value per campaign."""
    s = Sources(spark, root)
    won = stored(customers.won_customers(s.order_lines, s.ad_clicks), root, "customers", "won")
    return customers.acquisition_cost(won, s.order_lines, s.campaign_days)


def customer_profile_run(spark: SparkSession, root: str) -> DataFrame:
    """Store and return one profile per customer."""
    s = Sources(spark, root)
    return stored(customers.customer_profile(
        s.accounts, s.order_lines, s.support_tickets, s.nps_responses, s.web_sessions), root, "customers", "profiles")


def campaign_credit_run(spark: SparkSession, root: str) -> DataFrame:
    """Store the journeys to the first order; return each campaign's share in the won ones."""
    s = Sources(spark, root)
    return credit.campaign_credit(stored(credit.journeys(s.ad_clicks, s.order_lines), root, "customers", "journeys"))
