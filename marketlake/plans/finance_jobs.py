"""Finance jobs: the order build, profit and loss, unit economics, cash, recurring pass
revenue and catering invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import build, finance, passes, settlements
from marketlake.operators.revenue import month_range
from marketlake.plans.common import of_kind, orders_now, table

# The day the reports are taken: the day after the data set's last day.
AS_OF = "2026-01-01"


def built_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.build_orders(orders_now(spark, data_dir), table(spark, data_dir, "order_lines"),
                              table(spark, data_dir, "restaurants"), table(spark, data_dir, "diners"),
                              table(spark, data_dir, "user_subscriptions"), table(spark, data_dir, "subscription_plans"),
                              table(spark, data_dir, "promo_codes"), as_of=f"{AS_OF} 00:00:00")


def order_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built orders: distance, pricing, reorder flag, pass benefits and promotions applied in order.

    ``order_ledger`` takes the revenue ledger from them.
    """
    return built_orders(spark, data_dir)


def order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue ledger of built orders, then catering and pass revenue."""
    return build.build_ledger(built_orders(spark, data_dir), table(spark, data_dir, "catering_orders"),
                              table(spark, data_dir, "user_subscriptions"), table(spark, data_dir, "subscription_plans"))


def profit_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, cost of goods, gross profit and margin, operating expenses and income, tips excluded."""
    return finance.profit_and_loss(orders_now(spark, data_dir), table(spark, data_dir, "catering_orders"),
                                   of_kind(spark, data_dir, "company_records", "expense"))


def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly order value, revenue, cost and contribution per completed order."""
    return finance.unit_economics(orders_now(spark, data_dir))


def _cash(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.cash_flow(orders_now(spark, data_dir), table(spark, data_dir, "catering_orders"),
                             table(spark, data_dir, "user_subscriptions"), table(spark, data_dir, "subscription_plans"))


def cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly inflow, outflow, net, running balance and quarter-to-date tax."""
    return _cash(spark, data_dir)


def runway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of runway at the trailing three-month burn, and the projected balance."""
    return finance.runway(_cash(spark, data_dir), months=3)


def mrr_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly recurring pass revenue bridge with net revenue retention."""
    return finance.mrr_bridge(table(spark, data_dir, "user_subscriptions"), table(spark, data_dir, "subscription_plans"))


def invoice_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catering invoices with due dates, the day they were paid and their status as of the report day."""
    payments = of_kind(spark, data_dir, "company_records", "payment").select("account_id", "month", "date", "amount")
    return finance.invoice_status(table(spark, data_dir, "catering_orders"), payments, AS_OF)


def invoice_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpaid catering invoices in 30-day bands of days since issue."""
    return finance.invoice_aging(invoice_status(spark, data_dir), AS_OF)


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return of_kind(spark, data_dir, "company_records", "employee").select(
        F.col("record_id").alias("employee_id"), "department", F.col("amount").alias("salary"),
        F.col("date").alias("hire_date"), F.col("end_date").alias("termination_date"))


def revenue_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly platform revenue over the employees at the month's end."""
    return finance.revenue_per_employee(orders_now(spark, data_dir), table(spark, data_dir, "catering_orders"), table(spark, data_dir, "user_subscriptions"),
                                        table(spark, data_dir, "subscription_plans"), _employees(spark, data_dir))


def department_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and payroll by department at each month end, up to the last month with any record but budgets."""
    _, last = month_range((table(spark, data_dir, "company_records").filter("kind != 'budget'"), "date"))
    return finance.department_costs(_employees(spark, data_dir), None, last)


def restaurant_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly payout statement per restaurant, later refunds taken back and debts carried forward."""
    return settlements.restaurant_settlements(table(spark, data_dir, "food_orders"))


def pass_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income of delivery passes against fees waived and discounts given, by plan and month."""
    return passes.pass_profit(orders_now(spark, data_dir), table(spark, data_dir, "user_subscriptions"), table(spark, data_dir, "subscription_plans"))
