"""The dashboard job: the sales and payment queries run in turn over written marts.

The marts the dashboard reads are written first; then the eight queries (KPI totals, sales by
state, monthly trend, top categories, sales by weekday, daily sales, payments by type and
customers by instalments) run against them in turn, together with the figures derived from
their results (growth, payment share and the box plot of daily sales).  Each result is written
next to the marts, and the job returns one row per result with its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import analytics as A
from orderlake.plans import marts as M
from orderlake.plans.refresh import row_counts
from orderlake.plans.staging import staged
from orderlake.session import run_folder
from orderlake.sources.tables import run_concurrently, write_table


def dashboard_figures(
    sales: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    calendar_days: int | None = None,
) -> dict[str, DataFrame]:
    """Every dashboard result as a DataFrame, in the order the dashboard shows them."""
    totals = A.kpi_period_totals(sales)
    by_type = A.payments_by_type(payments)
    daily = A.daily_sales(sales, dates, calendar_days)
    return {
        "kpi_period_totals": totals,
        "kpi_growth": A.kpi_growth(totals),
        "sales_by_state": A.sales_by_state(sales, customers),
        "monthly_sales_trend": A.monthly_sales_trend(sales),
        "top_categories": A.top_categories(sales, products),
        "sales_by_weekday": A.sales_by_weekday(sales, dates, calendar_days),
        "daily_sales": daily,
        "weekday_sales_distribution": A.weekday_sales_distribution(daily),
        "payments_by_type": by_type,
        "payment_type_share": A.payment_type_share(by_type),
        "customers_by_installments": A.customers_by_installments(payments, customers),
    }


def dashboard_refresh(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write the marts the dashboard reads, run the dashboard over them and write its results."""
    root = run_folder(spark, "dashboard_refresh")
    orders = staged(spark, land_dir, "orders")
    marts = {
        "fact_sales": M.fact_sales(staged(spark, land_dir, "order_items"), orders),
        "fact_payments": M.fact_payments(staged(spark, land_dir, "order_payments"), orders),
        "dim_customers": M.dim_customers(staged(spark, land_dir, "customers")),
        "dim_products": M.dim_products(
            staged(spark, land_dir, "products"), staged(spark, land_dir, "product_category_name_translation")
        ),
        "dim_dates": M.dim_dates(spark),
    }
    written = run_concurrently({n: (lambda n=n, df=df: write_table(df, f"{root}/marts/{n}")) for n, df in marts.items()})
    figures = dashboard_figures(
        written["fact_sales"],
        written["fact_payments"],
        written["dim_customers"],
        written["dim_products"],
        written["dim_dates"],
        M.CALENDAR_DAYS,
    )
    # The queries run in turn as the dashboard shows them; independent ones may overlap.
    results = run_concurrently({n: (lambda n=n, df=df: write_table(df, f"{root}/dashboard/{n}")) for n, df in figures.items()})
    return row_counts(results)
