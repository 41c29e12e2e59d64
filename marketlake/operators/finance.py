"""Finance analyses: profit and loss, unit economics, cash flow, runway, recurring
pass revenue and catering invoices.

Consumer revenue is the platform's take on completed orders (commission on the
subtotal and its share of the delivery fee), business revenue the commission on
delivered catering. Tips pass through to drivers and are never revenue.
Discounts are funded by the platform and are its cost of goods. Each job
aggregates the fact tables to months first and joins the small monthly tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.calendar import month_start
from marketlake.functions.money import MONEY, cents, dec, zero_money
from marketlake.operators.revenue import (CATERING_COMMISSION_RATE, COMMISSION_RATE, DELIVERY_FEE_SHARE,
                                          month_range, monthly_invoices, plan_prices, subscription_months)

# Income tax paid on each month's positive net cash flow.
TAX_RATE = "0.21"
# Days an invoice may stay unpaid after issue.
PAYMENT_TERMS_DAYS = 30


def monthly_consumer(orders: DataFrame, commission_rate: str = COMMISSION_RATE,
                     fee_share: str = DELIVERY_FEE_SHARE) -> DataFrame:
    """Per month of completed orders: orders, gross subtotal, platform revenue, discounts
    and refunds (the totals of refunded orders, tips excluded)."""
    done = F.col("status") == "completed"
    refunded = F.col("status") == "refunded"
    return (orders.groupBy(month_start(F.col("created_at")).alias("month"))
            .agg(F.count_if(done).alias("orders"),
                 F.sum(F.when(done, F.col("subtotal"))).alias("_sub"),
                 F.sum(F.when(done, F.col("delivery_fee"))).alias("_fee"),
                 F.sum(F.when(done, F.col("discount_amount"))).alias("_disc"),
                 F.sum(F.when(refunded, F.col("total") - F.col("tip_amount"))).alias("_refunds"))
            .select("month", "orders",
                    cents(F.coalesce("_sub", zero_money())).alias("gross_subtotal"),
                    cents(F.coalesce(F.col("_sub") * dec(commission_rate) + F.col("_fee") * dec(fee_share),
                                     zero_money())).alias("consumer_revenue"),
                    cents(F.coalesce("_disc", zero_money())).alias("discounts"),
                    cents(F.coalesce("_refunds", zero_money())).alias("refunds")))


def monthly_business(catering_orders: DataFrame, rate: str = CATERING_COMMISSION_RATE) -> DataFrame:
    """Per month: delivered catering orders and the commission on them."""
    return (catering_orders.filter(F.col("status") == "delivered")
            .groupBy(month_start(F.col("order_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("catering_orders"),
                 cents(F.sum("total") * dec(rate)).alias("business_revenue")))


def _monthly_expenses(expenses: DataFrame | None) -> DataFrame | None:
    if expenses is None:
        return None
    return (expenses.groupBy(month_start(F.col("date")).alias("month"))
            .agg(cents(F.sum("amount")).alias("operating_expenses")))


def profit_and_loss(orders: DataFrame, catering_orders: DataFrame, expenses: DataFrame | None = None) -> DataFrame:
    """Monthly revenue, cost of goods (discounts), gross profit and margin, operating
    expenses and operating income.

    ``expenses`` (date, amount) is optional; without it operating expenses are 0.
    Every month with consumer or business activity is present.
    """
    c = monthly_consumer(orders)
    b = monthly_business(catering_orders)
    pl = c.join(b, "month", "full")
    opex = _monthly_expenses(expenses)
    if opex is not None:
        pl = pl.join(opex, "month", "full")
    else:
        pl = pl.withColumn("operating_expenses", zero_money())
    z = zero_money()
    revenue = cents(F.coalesce("consumer_revenue", z) + F.coalesce("business_revenue", z))
    gross = cents(revenue - F.coalesce("discounts", z))
    return pl.select(
        "month",
        F.coalesce("consumer_revenue", z).alias("consumer_revenue"),
        F.coalesce("business_revenue", z).alias("business_revenue"),
        revenue.alias("revenue"),
        F.coalesce("discounts", z).alias("cost_of_goods"),
        gross.alias("gross_profit"),
        F.try_divide(gross.cast("double"), revenue.cast("double")).alias("gross_margin"),
        F.coalesce("operating_expenses", z).alias("operating_expenses"),
        cents(gross - F.coalesce("operating_expenses", z)).alias("operating_income"))


def unit_economics(orders: DataFrame, commission_rate: str = COMMISSION_RATE,
                   fee_share: str = DELIVERY_FEE_SHARE) -> DataFrame:
    """Per month: completed orders, average order value, revenue, cost (discounts) and
    contribution per order, and gross margin."""
    m = monthly_consumer(orders, commission_rate, fee_share).filter(F.col("orders") > 0)
    n = F.col("orders").cast("double")
    contribution = (F.col("consumer_revenue") - F.col("discounts")).cast("double")
    return m.select(
        "month", "orders",
        (F.col("gross_subtotal").cast("double") / n).alias("average_order_value"),
        (F.col("consumer_revenue").cast("double") / n).alias("revenue_per_order"),
        (F.col("discounts").cast("double") / n).alias("cost_per_order"),
        (contribution / n).alias("contribution_per_order"),
        F.try_divide(contribution, F.col("consumer_revenue").cast("double")).alias("gross_margin"))


def monthly_pass_revenue(user_subscriptions: DataFrame, subscription_plans: DataFrame,
                         first_month: str, last_month: str) -> DataFrame:
    priced = plan_prices(user_subscriptions.select("subscription_id", "user_id", "plan_id", "started_at", "ended_at"),
                         subscription_plans)
    return (subscription_months(priced, first_month, last_month)
            .groupBy("month").agg(F.sum("monthly_price").cast(MONEY).alias("pass_revenue")))


def cash_flow(orders: DataFrame, catering_orders: DataFrame, user_subscriptions: DataFrame,
              subscription_plans: DataFrame, opening_balance: str = "0.00", tax_rate: str = TAX_RATE) -> DataFrame:
    """Monthly inflow (platform revenue from orders, catering and passes, and what was paid
    for orders refunded later), outflow (discounts and refunds), tax on positive net, the
    running balance and the tax paid in the quarter to date. A refunded order so adds
    nothing to the net. Passes count up to the last month of any of the tables.

    The per-month table holds one row per month, so its running sums use a window
    ordered by month over that small table.
    """
    c = monthly_consumer(orders)
    b = monthly_business(catering_orders)
    months = month_range((orders, "created_at"), (catering_orders, "order_date"), (user_subscriptions, "started_at"))
    p = monthly_pass_revenue(user_subscriptions, subscription_plans, *months)
    z = zero_money()
    m = c.join(b, "month", "full").join(p, "month", "full")
    inflow = cents(F.coalesce("consumer_revenue", z) + F.coalesce("business_revenue", z)
                   + F.coalesce("pass_revenue", z) + F.coalesce("refunds", z))
    outflow = cents(F.coalesce("discounts", z) + F.coalesce("refunds", z))
    m = m.select("month", inflow.alias("inflow"), outflow.alias("outflow"))
    net = cents(F.col("inflow") - F.col("outflow"))
    tax = cents(F.greatest(net, z) * dec(tax_rate))
    m = m.withColumn("net", net).withColumn("tax", tax)
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    quarter = (Window.partitionBy(F.year("month"), F.quarter("month")).orderBy("month")
               .rowsBetween(Window.unboundedPreceding, 0))
    return m.select("month", "inflow", "outflow", "net", "tax",
                    cents(F.sum(F.col("net") - F.col("tax")).over(upto) + dec(opening_balance)).alias("balance"),
                    cents(F.sum("tax").over(quarter)).alias("tax_quarter_to_date"))


def runway(cash: DataFrame, months: int = 3) -> DataFrame:
    """Months of runway: balance over the trailing mean monthly burn, and the balance
    projected ``months`` ahead at that burn. Burn is the net outflow after tax (0 in a
    month that adds cash); without burn the runway is null."""
    trailing = Window.orderBy("month").rowsBetween(-(months - 1), 0)
    burn = F.greatest(F.col("tax") - F.col("net"), zero_money()).cast("double")
    out = cash.withColumn("burn", burn).withColumn("mean_burn", F.avg("burn").over(trailing))
    return out.select("month", "balance", "burn", "mean_burn",
                      F.when(F.col("mean_burn") > 0,
                             F.greatest(F.col("balance").cast("double"), F.lit(0.0)) / F.col("mean_burn"))
                      .alias("runway_months"),
                      (F.col("balance").cast("double") - F.lit(months) * F.col("mean_burn")).alias("projected_balance"))


def mrr_bridge(user_subscriptions: DataFrame, subscription_plans: DataFrame) -> DataFrame:
    """Monthly recurring pass revenue bridge: opening + new + expansion - contraction -
    churn = closing, with paying diners and net revenue retention.

    A diner's MRR in a month is the monthly price of the passes overlapping it. Each
    (diner, month) with MRR also emits its value as the next month's "previous", so
    the bridge needs no dense diner x month grid. Months run from the first start of a pass
    to the last start or end.
    """
    first_month, last_month = month_range((user_subscriptions, "started_at"), (user_subscriptions, "ended_at"))
    priced = plan_prices(user_subscriptions.select("subscription_id", "user_id", "plan_id", "started_at", "ended_at"),
                         subscription_plans)
    cur = (subscription_months(priced, first_month, last_month)
           .groupBy("user_id", "month").agg(F.sum("monthly_price").alias("mrr")))
    hi = F.lit(last_month).cast("date")
    shifted = (cur.select("user_id", F.add_months("month", 1).alias("month"), F.col("mrr").alias("prev"))
               .filter(F.col("month") <= hi))
    both = (cur.select("user_id", "month", "mrr", F.lit(None).cast(MONEY).alias("prev"))
            .unionByName(shifted.select("user_id", "month", F.lit(None).cast(MONEY).alias("mrr"), "prev"))
            .groupBy("user_id", "month").agg(F.coalesce(F.sum("mrr"), zero_money()).alias("mrr"),
                                             F.coalesce(F.sum("prev"), zero_money()).alias("prev")))
    a, p = F.col("mrr"), F.col("prev")
    zero = Decimal("0.00")
    per_month = both.groupBy("month").agg(
        F.sum("prev").alias("opening"),
        F.sum(F.when((p == zero) & (a > zero), a).otherwise(zero)).alias("new"),
        F.sum(F.when((p > zero) & (a > p), a - p).otherwise(zero)).alias("expansion"),
        F.sum(F.when((p > zero) & (a > zero) & (a < p), p - a).otherwise(zero)).alias("contraction"),
        F.sum(F.when((p > zero) & (a == zero), p).otherwise(zero)).alias("churn"),
        F.sum("mrr").alias("closing"),
        F.count_if(a > zero).alias("paying_diners"))
    money = ["opening", "new", "expansion", "contraction", "churn", "closing"]
    retained = F.col("opening") + F.col("expansion") - F.col("contraction") - F.col("churn")
    return per_month.select("month", *[cents(F.col(c)).alias(c) for c in money], "paying_diners",
                            F.try_divide(retained.cast("double"), F.col("opening").cast("double"))
                            .alias("net_revenue_retention"))


def catering_invoices(catering_orders: DataFrame, as_of: str, terms_days: int = PAYMENT_TERMS_DAYS) -> DataFrame:
    """One invoice per account and month of delivered catering, issued on the first day of
    the next month (or ``as_of`` if earlier), due ``terms_days`` later."""
    invoices = monthly_invoices(catering_orders).drop("orders")
    issued = F.least(F.add_months("month", 1), F.lit(as_of).cast("date"))
    return invoices.withColumn("issued_date", issued).withColumn("due_date", F.date_add("issued_date", terms_days))


def invoice_status(catering_orders: DataFrame, payments: DataFrame, as_of: str,
                   terms_days: int = PAYMENT_TERMS_DAYS) -> DataFrame:
    """Invoices with their due date and whether they are paid, pending or overdue as of a date.

    ``payments`` (account_id, month, date, amount) may pay an invoice in parts: it is paid
    on the first day by whose end they add up to its amount, be it late. Payments after
    ``as_of`` don't count yet, and those for a month without an invoice are ignored.
    """
    asof = F.lit(as_of).cast("date")
    upto = Window.partitionBy("account_id", "month").orderBy("date")
    paid = (payments.filter(F.col("date") <= asof)
            .groupBy("account_id", month_start(F.col("month")).alias("month"), "date").agg(F.sum("amount").alias("amount"))
            .select("account_id", "month", "date", F.sum("amount").over(upto).alias("so_far")))
    invoices = catering_invoices(catering_orders, as_of, terms_days)
    covered = F.min(F.when(F.col("so_far") >= F.col("amount"), F.col("date")))
    invoices = (invoices.join(paid, ["account_id", "month"], "left")
                .groupBy(*invoices.columns).agg(covered.alias("paid_date")))
    status = (F.when(F.col("paid_date").isNotNull(), "paid")
              .when(F.col("due_date") > asof, "pending").otherwise("overdue"))
    return invoices.withColumn("status", status)


def invoice_aging(invoices: DataFrame, as_of: str, band_days: int = 30, last_band: int = 90) -> DataFrame:
    """Unpaid invoices by days since issue: [0, 30), [30, 60), [60, 90) and 90 or more."""
    days = F.datediff(F.lit(as_of).cast("date"), F.col("issued_date"))
    lo = F.least(F.floor(days / band_days) * band_days, F.lit(last_band)).cast("int")
    label = F.when(lo >= last_band, F.format_string("%d+", lo)).otherwise(
        F.format_string("%d-%d", lo, lo + band_days - 1))
    return (invoices.filter(F.col("status") != "paid")
            .groupBy(lo.alias("band_start"), label.alias("band"))
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount").cast(MONEY).alias("amount"),
                 F.count_distinct("account_id").alias("accounts")))


def revenue_per_employee(orders: DataFrame, catering_orders: DataFrame, user_subscriptions: DataFrame,
                         subscription_plans: DataFrame, employees: DataFrame) -> DataFrame:
    """Monthly platform revenue from orders, catering and passes over the headcount at the month's end.

    Months run from the first to the last with an order of any status or a catering order.
    Revenue is rounded once, after summing; tips are not part of it. ``employees`` is as for
    ``department_costs``. Without employees the ratio is null.
    """
    done, delivered = F.col("status") == "completed", F.col("status") == "delivered"
    take = F.sum(F.when(done, F.col("subtotal"))) * dec(COMMISSION_RATE), F.sum(F.when(done, F.col("delivery_fee"))) * dec(DELIVERY_FEE_SHARE)
    consumer = orders.groupBy(month_start(F.col("created_at")).alias("month")).agg((take[0] + take[1]).alias("revenue"))
    business = (catering_orders.groupBy(month_start(F.col("order_date")).alias("month"))
                .agg((F.sum(F.when(delivered, F.col("total"))) * dec(CATERING_COMMISSION_RATE)).alias("revenue")))
    active = consumer.unionByName(business)
    months = active.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(F.explode(F.expr("sequence(lo, hi, INTERVAL 1 MONTH)")).alias("month"))

    span = month_range((orders, "created_at"), (catering_orders, "order_date"))
    passes = monthly_pass_revenue(user_subscriptions, subscription_plans, *span).toDF("month", "revenue")
    revenue = active.unionByName(passes).groupBy("month").agg(cents(F.sum("revenue")).alias("revenue"))
    heads = (department_costs(employees, *span).groupBy(F.trunc("month_end", "month").alias("month"))
             .agg(F.sum("headcount").alias("headcount")))
    out = months.join(revenue, "month", "left").join(heads, "month", "left").select(
        "month", F.coalesce("revenue", zero_money()).alias("revenue"), F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount"))
    return out.withColumn("revenue_per_employee", F.try_divide(F.col("revenue").cast("double"), F.col("headcount").cast("double")))


def budget_variance(budgets: DataFrame, expenses: DataFrame) -> DataFrame:
    """Planned against actual spend by department and month, with actual / planned.

    ``budgets`` (department, month, planned) and ``expenses`` (department, date,
    amount) are each aggregated to department and month before a full outer join,
    so a month with a budget and no spend (or the reverse) still appears.
    """
    plan = (budgets.groupBy("department", month_start(F.col("month")).alias("month"))
            .agg(F.sum("planned").cast(MONEY).alias("planned")))
    actual = (expenses.groupBy("department", month_start(F.col("date")).alias("month"))
              .agg(F.sum("amount").cast(MONEY).alias("actual")))
    j = plan.join(actual, ["department", "month"], "full")
    z = zero_money()
    return j.select("department", "month", F.coalesce("planned", z).alias("planned"),
                    F.coalesce("actual", z).alias("actual"),
                    cents(F.coalesce("actual", z) - F.coalesce("planned", z)).alias("variance"),
                    F.try_divide(F.col("actual").cast("double"), F.col("planned").cast("double")).alias("ratio"))


def department_costs(employees: DataFrame, first_month: str | None, last_month: str) -> DataFrame:
    """Headcount and monthly payroll (annual salary / 12) by department at each month end.

    ``employees`` (employee_id, department, salary, hire_date, termination_date). An
    employee counts at a month end when hired on or before it and not terminated by
    it. Without ``first_month`` the months begin with each department's first hire. Each
    employee expands to the months of their employment within the range, so the work grows
    with the employees, with no employee x month join.
    """
    lo, hi = F.trunc(F.lit(first_month).cast("date"), "month"), F.trunc(F.lit(last_month).cast("date"), "month")
    first = F.greatest(F.trunc("hire_date", "month"), lo)  # a null bound counts for nothing
    last = F.least(F.coalesce(F.trunc("termination_date", "month"), hi), hi)
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array())
    e = (employees.select("employee_id", "department", "salary", "hire_date", "termination_date",
                          F.explode(F.transform(months, F.last_day)).alias("month_end")))
    e = e.filter(F.col("termination_date").isNull() | (F.col("termination_date") > F.col("month_end")))
    return (e.groupBy("department", "month_end")
            .agg(F.count(F.lit(1)).alias("headcount"), cents(F.sum(F.col("salary") / 12)).alias("payroll")))
