"""Published reports, each a function of a session and a folder of input tables.

Every job reads the raw tables it needs from ``tables_dir`` (one Parquet
table per name: ``pos_transactions``, ``delivery_receipts``,
``replenishment_orders``, ``product_changes``, ``shelf_price_changes``,
``supplier_cost_changes``, ``safety_thresholds``, ``inventory_marks``,
``workbook_cells``) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import quality
from larder.plans import analytics, baskets, deliveries, intake, inventory, layout, master, orders, planning, profit, sales, stock_costs, stock_levels
from larder.session import saved, work_folder
from larder.sources.tables import clustered_write, read_table
from larder.streaming import nightly
from larder.streaming.inventory_export import parquet_staging


# ---------------------------------------------------------------- inputs

def _staged_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_changes")


def product_history_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master.product_history(_staged_products(spark, tables_dir))


def catalog_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master.current_products(product_history_of(spark, tables_dir))


def changes_with_uploads_of(spark: SparkSession, tables_dir: str, table: str, kind: intake.IntakeKind) -> DataFrame:
    """A staged change table plus the rows staged from uploaded spreadsheets of the same kind."""
    staged = read_table(spark, tables_dir, table)
    uploaded = intake.stage(read_table(spark, tables_dir, "workbook_cells"), kind)
    return staged.unionByName(uploaded.select(*staged.columns))


def cost_history_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master.supplier_cost_history(read_table(spark, tables_dir, "supplier_cost_changes"))


def price_history_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master.selling_price_history(read_table(spark, tables_dir, "shelf_price_changes"))


def sales_bronze_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.bronze(read_table(spark, tables_dir, "pos_transactions"))


def sales_silver_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.silver(sales_bronze_of(spark, tables_dir), catalog_of(spark, tables_dir))


def sales_quarantine_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.quarantine(sales_bronze_of(spark, tables_dir), catalog_of(spark, tables_dir))


def sales_gold_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.gold(sales_silver_of(spark, tables_dir))


def current_costs_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master.current_costs(cost_history_of(spark, tables_dir))


def deliveries_bronze_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.bronze(read_table(spark, tables_dir, "delivery_receipts"))


def deliveries_silver_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.silver(
        deliveries_bronze_of(spark, tables_dir), catalog_of(spark, tables_dir), current_costs_of(spark, tables_dir)
    )


def deliveries_quarantine_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.quarantine(
        deliveries_bronze_of(spark, tables_dir), catalog_of(spark, tables_dir), current_costs_of(spark, tables_dir)
    )


def deliveries_gold_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.gold(deliveries_silver_of(spark, tables_dir))


def limits_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.safety_limits(read_table(spark, tables_dir, "safety_thresholds"))


def orders_bronze_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.bronze(read_table(spark, tables_dir, "replenishment_orders"))


def _order_inputs(spark: SparkSession, tables_dir: str) -> tuple:
    return (
        orders_bronze_of(spark, tables_dir),
        catalog_of(spark, tables_dir),
        current_costs_of(spark, tables_dir),
        limits_of(spark, tables_dir),
    )


def orders_silver_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.silver(*_order_inputs(spark, tables_dir))


def orders_quarantine_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.quarantine(*_order_inputs(spark, tables_dir))


# ---------------------------------------------------------------- master data

def product_master_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 product history from the staged product change log."""
    return product_history_of(spark, tables_dir)


def current_product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's open master version."""
    return catalog_of(spark, tables_dir)


def products_as_of_date(spark: SparkSession, tables_dir: str, day: str = "2025-02-15") -> DataFrame:
    """Each product's master version valid on ``day``."""
    return master.products_as_of(product_history_of(spark, tables_dir), F.lit(dt.date.fromisoformat(day)))


def selling_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 selling-price history per product and store."""
    return price_history_of(spark, tables_dir)


def supplier_cost_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 supplier-cost history per product."""
    return cost_history_of(spark, tables_dir)


def supplier_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of supplier between back-to-back cost versions."""
    return master.supplier_switches(cost_history_of(spark, tables_dir))


# ---------------------------------------------------------------- sales

def sales_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales bronze: every landed till row with sale date and audit columns."""
    return sales_bronze_of(spark, tables_dir)


def sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per parsed basket line with its amount."""
    return sales.lines(sales_bronze_of(spark, tables_dir)).drop("LoadTimestamp", "ProcessingDate")


def sales_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, enriched sales lines."""
    return sales_silver_of(spark, tables_dir)


def sales_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected sales, one row per broken rule."""
    return sales_quarantine_of(spark, tables_dir)


def sales_gold_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales totals per store, product and unit price."""
    return sales_gold_of(spark, tables_dir)


def sales_invalid_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales reject counts per date category, type and reason."""
    return sales.invalid_summary(sales_quarantine_of(spark, tables_dir))


def sales_feed_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales feed health per date category."""
    return sales.feed_metrics_one_pass(sales_bronze_of(spark, tables_dir), catalog_of(spark, tables_dir))


def sales_expectation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass and fail counts of the sales expectations over silver rows."""
    return sales.expectation_counts(sales_silver_of(spark, tables_dir))


# ---------------------------------------------------------------- deliveries

def deliveries_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries bronze: every landed delivery row with audit columns."""
    return deliveries_bronze_of(spark, tables_dir)


def deliveries_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, enriched deliveries."""
    return deliveries_silver_of(spark, tables_dir)


def deliveries_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected deliveries, one row per broken rule."""
    return deliveries_quarantine_of(spark, tables_dir)


def deliveries_gold_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delivered quantity and cost per store, product and unit cost."""
    return deliveries_gold_of(spark, tables_dir)


def deliveries_invalid_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery reject counts per date category, type and reason."""
    return deliveries.invalid_summary(deliveries_quarantine_of(spark, tables_dir))


def deliveries_feed_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery feed health per date category, from one pass over the delivery rows."""
    return deliveries.feed_metrics_one_pass(
        deliveries_bronze_of(spark, tables_dir), catalog_of(spark, tables_dir), current_costs_of(spark, tables_dir)
    )


def deliveries_expectation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass and fail counts of the delivery expectations over silver rows."""
    return deliveries.expectation_counts(deliveries_silver_of(spark, tables_dir))


def delivery_price_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching price, wrong price, other supplier or no current cost, per sound delivery."""
    return deliveries.price_diagnosis(deliveries_bronze_of(spark, tables_dir), current_costs_of(spark, tables_dir))


def delivery_total_cost_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery lines whose total cost disagrees with quantity x unit cost."""
    return deliveries.total_cost_mismatches(deliveries_bronze_of(spark, tables_dir))


def delivery_cost_vs_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sound deliveries judged against the cost in force on their shipment day and today."""
    return deliveries.cost_then_and_now(deliveries_bronze_of(spark, tables_dir), cost_history_of(spark, tables_dir))


# ---------------------------------------------------------------- orders

def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order line with the header fields."""
    return orders.lines(orders_bronze_of(spark, tables_dir))


def orders_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated order lines: complete, timely, known product, supplier price and within the safety cap."""
    return orders_silver_of(spark, tables_dir)


def orders_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected orders and order lines, one row per broken rule."""
    return orders_quarantine_of(spark, tables_dir)


def orders_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting projection of validated order lines."""
    return orders.gold(orders_silver_of(spark, tables_dir))


def orders_invalid_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order reject counts, last load time and affected files per date category, type and reason."""
    return orders.invalid_summary(orders_quarantine_of(spark, tables_dir))


def orders_feed_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order feed health per date category, from one pass over the orders."""
    return orders.feed_metrics_one_pass(*_order_inputs(spark, tables_dir))


def orders_expectation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass and fail counts of the order expectations over silver rows."""
    return orders.expectation_counts(orders_silver_of(spark, tables_dir))


def order_threshold_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line against its store's safety limit and the 3x cap."""
    return orders.threshold_check(orders.lines(orders_bronze_of(spark, tables_dir)), limits_of(spark, tables_dir))


def order_summary_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's summary block checked against its own lines."""
    return orders.summary_check(orders_bronze_of(spark, tables_dir))


def duplicate_threshold_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-store pairs with more than one safety limit."""
    return orders.duplicate_limit_keys(read_table(spark, tables_dir, "safety_thresholds"))


# ---------------------------------------------------------------- profit and inventory

def profit_all_days_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    sold = sales.gold(sales_silver_of(spark, tables_dir), ["TransactionDate", "StoreID", "ProductID", "UnitPrice"])
    return profit.profit_by_day(deliveries_gold_of(spark, tables_dir), sold)


def daily_profit(spark: SparkSession, tables_dir: str, day: str = "2025-02-28") -> DataFrame:
    """Profit per product and store for one day."""
    return profit.daily_profit(
        deliveries_gold_of(spark, tables_dir), sales_gold_of(spark, tables_dir), dt.date.fromisoformat(day)
    )


def daily_profit_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily profit for every business day in either gold table."""
    return profit_all_days_of(spark, tables_dir)


def category_daily_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost, profit and margin per product category and day."""
    return profit.category_margin(profit_all_days_of(spark, tables_dir), catalog_of(spark, tables_dir))


def inventory_deltas_sales(spark: SparkSession, tables_dir: str, day: str = "2025-02-28") -> DataFrame:
    """Stock decreases from one day's sales gold rows loaded after the sales mark."""
    return inventory.sales_deltas(
        sales_gold_of(spark, tables_dir), read_table(spark, tables_dir, "inventory_marks"), dt.date.fromisoformat(day)
    )


def inventory_deltas_deliveries(spark: SparkSession, tables_dir: str, day: str = "2025-03-01") -> DataFrame:
    """Stock increases from one day's delivery gold rows loaded after the deliveries mark."""
    return inventory.delivery_deltas(
        deliveries_gold_of(spark, tables_dir), read_table(spark, tables_dir, "inventory_marks"),
        dt.date.fromisoformat(day),
    )


def inventory_export_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New stock movements since each process's mark, with the next marks."""
    return inventory.incremental_movements(
        sales_silver_of(spark, tables_dir), deliveries_silver_of(spark, tables_dir),
        read_table(spark, tables_dir, "inventory_marks"),
    )


# ---------------------------------------------------------------- analytics

def store_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units, lines and distinct transactions per store and sale day."""
    return analytics.store_daily_revenue(sales_silver_of(spark, tables_dir))


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of transactions by normalised payment method per store and sale day."""
    return analytics.payment_method_mix(sales_bronze_of(spark, tables_dir))


def basket_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and largest basket per store and day, resent baskets counted once."""
    return analytics.basket_size_stats(sales_silver_of(spark, tables_dir))


def basket_value_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile basket value per store."""
    return analytics.basket_value_quantiles(sales_silver_of(spark, tables_dir))


def store_daily_distinct_products_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct products sold per store and day (HLL sketch)."""
    return analytics.distinct_products_approx(sales_silver_of(spark, tables_dir))


def top_products_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products by revenue in each store."""
    return analytics.top_products_per_store(sales_silver_of(spark, tables_dir))


def short_shelf_life_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated deliveries arriving seven days or less before expiry."""
    return analytics.short_shelf_life(deliveries_silver_of(spark, tables_dir))


def running_stock_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily deliveries minus sales per product and store with the running position."""
    return analytics.running_stock_position(sales_silver_of(spark, tables_dir), deliveries_silver_of(spark, tables_dir))


def forecast_vs_actual_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each validated order line's forecast against units sold in the next seven days."""
    return analytics.forecast_vs_actual(orders_silver_of(spark, tables_dir), sales_silver_of(spark, tables_dir))


def order_delivery_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill rate and lateness of each validated order line."""
    return analytics.order_delivery_match(orders_silver_of(spark, tables_dir), deliveries_silver_of(spark, tables_dir))


def sales_price_vs_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sold line's till price against the shelf price in force at the time of sale."""
    return analytics.sales_price_vs_list(sales_silver_of(spark, tables_dir), price_history_of(spark, tables_dir))


def resent_sales_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Till transactions delivered in more than one file, and what the resends add."""
    return analytics.resent_sales_baskets(read_table(spark, tables_dir, "pos_transactions"))


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file of the three feeds, how late its rows are against the folder date."""
    return analytics.late_files(
        read_table(spark, tables_dir, "pos_transactions"), read_table(spark, tables_dir, "delivery_receipts"),
        read_table(spark, tables_dir, "replenishment_orders"),
    )


def remark_email_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each delivery remark is a well-formed e-mail address."""
    return analytics.remark_emails(read_table(spark, tables_dir, "delivery_receipts"))


def basket_parse_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse outcome and line counts of every till row's basket text."""
    return sales.parse_outcomes(read_table(spark, tables_dir, "pos_transactions"))


def data_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, invalid and success rate per feed and date category, in one table."""
    return quality.scorecard({
        "sales": sales_feed_metrics(spark, tables_dir),
        "deliveries": deliveries_feed_metrics(spark, tables_dir),
        "orders": orders_feed_metrics(spark, tables_dir),
    })


# ---------------------------------------------------------------- spreadsheet intake

def stage_product_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged product change rows from uploaded product spreadsheets."""
    return intake.stage(read_table(spark, tables_dir, "workbook_cells"), intake.PRODUCT)


def stage_price_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged selling-price change rows from uploaded price spreadsheets."""
    return intake.stage(read_table(spark, tables_dir, "workbook_cells"), intake.PRICE)


def stage_cost_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged supplier-cost change rows from uploaded cost spreadsheets."""
    return intake.stage(read_table(spark, tables_dir, "workbook_cells"), intake.COST)


def workbook_header_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw spreadsheet header with its cleaned name and sheet count."""
    return intake.header_report(read_table(spark, tables_dir, "workbook_cells"))


# ---------------------------------------------------------------- market baskets

def frequent_item_pairs(spark: SparkSession, tables_dir: str, min_support: float = 0.002) -> DataFrame:
    """Product pairs bought together in enough baskets, with support, confidence and lift."""
    return baskets.item_pairs(sales_silver_of(spark, tables_dir), min_support)


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.002) -> DataFrame:
    """All product sets of up to three items bought together in enough baskets."""
    return baskets.itemsets(sales_silver_of(spark, tables_dir), min_support, 3)


def copurchase_product_groups(spark: SparkSession, tables_dir: str, min_support: float = 0.002) -> DataFrame:
    """Connected clusters of the frequent co-purchase graph."""
    return baskets.copurchase_groups(spark, sales_silver_of(spark, tables_dir), min_support)


# ---------------------------------------------------------------- planning and layout

def demand_forecast(spark: SparkSession, tables_dir: str, cutoff: str = "2025-03-18") -> DataFrame:
    """Daily unit demand per product and store for the two weeks from ``cutoff``."""
    return planning.forecast_demand(sales_silver_of(spark, tables_dir), dt.date.fromisoformat(cutoff))


def recommended_order_quantities(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-17") -> DataFrame:
    """Proposed supplier order lines from stock positions, expected demand and safety limits."""
    return planning.recommend_orders(
        sales_silver_of(spark, tables_dir), deliveries_silver_of(spark, tables_dir), limits_of(spark, tables_dir),
        current_costs_of(spark, tables_dir), dt.date.fromisoformat(as_of),
    )


def stockout_risk_model(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-17") -> DataFrame:
    """Risk per product and store of running out before the next delivery."""
    return planning.stockout_risk(
        sales.lines(sales_bronze_of(spark, tables_dir)).where("Quantity > 0"),
        deliveries_bronze_of(spark, tables_dir).where(deliveries.sound()),
        orders.lines(orders_bronze_of(spark, tables_dir)), dt.date.fromisoformat(as_of),
    )


def clustered_feed_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites the lines of the three feeds clustered by product and store; returns each file's rows and key range."""
    feeds = {
        "sales": sales.lines(sales_bronze_of(spark, tables_dir)),
        "deliveries": deliveries_bronze_of(spark, tables_dir),
        "orders": orders.lines(orders_bronze_of(spark, tables_dir)),
    }
    reports = []
    for feed, rows in feeds.items():
        path = work_folder(spark, f"clustered-{feed}")
        clustered_write(rows, path, layout.CLUSTER_KEYS)
        reports.append(layout.layout_report(feed, spark.read.schema(rows.schema).parquet(path)))
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------- further datasets

def orders_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders bronze: every landed order, nested structure kept, with audit columns."""
    return orders_bronze_of(spark, tables_dir)


def product_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged product changes with a boolean delete flag."""
    return master.product_updates(_staged_products(spark, tables_dir))


def price_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged selling-price changes with a boolean delete flag."""
    return master.price_updates(read_table(spark, tables_dir, "shelf_price_changes"))


def cost_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged supplier-cost changes with a boolean delete flag."""
    return master.cost_updates(read_table(spark, tables_dir, "supplier_cost_changes"))


def supplier_delivery_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill rate, punctuality and price accuracy per supplier."""
    return analytics.supplier_delivery_performance(
        orders_silver_of(spark, tables_dir), deliveries_silver_of(spark, tables_dir),
        delivery_price_diagnosis(spark, tables_dir),
    )


def feed_record_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many landed records of each feed and folder date were accepted, quarantined, both or neither."""
    products, costs = catalog_of(spark, tables_dir), current_costs_of(spark, tables_dir)
    return quality.reconciliation({
        "sales": sales.outcomes(sales_bronze_of(spark, tables_dir), products),
        "deliveries": deliveries.outcomes(deliveries_bronze_of(spark, tables_dir), products, costs),
        "orders": orders.outcomes(orders_bronze_of(spark, tables_dir), products, costs, limits_of(spark, tables_dir)),
    })


def fifo_cost_of_goods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per product, store and day with the cost of the oldest stock they took."""
    return stock_costs.fifo_cost(deliveries_bronze_of(spark, tables_dir), sales_silver_of(spark, tables_dir))


def price_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold in the two weeks before and after each selling-price change."""
    return stock_costs.price_change_effect(price_history_of(spark, tables_dir), sales_silver_of(spark, tables_dir))


def price_cost_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selling price, supplier cost, product attributes and margin at any moment, per product and store."""
    return master.price_cost_timeline(
        product_history_of(spark, tables_dir), price_history_of(spark, tables_dir), cost_history_of(spark, tables_dir))


def low_stock_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a store held less of a product than its safety limit."""
    return stock_levels.low_stock_periods(
        orders.lines(orders_bronze_of(spark, tables_dir)), deliveries_bronze_of(spark, tables_dir),
        sales_silver_of(spark, tables_dir), limits_of(spark, tables_dir))


def stock_count_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock levels stated in orders against what earlier levels, deliveries and sales imply."""
    return stock_levels.stock_count_variance(
        orders.lines(orders_bronze_of(spark, tables_dir)), deliveries_bronze_of(spark, tables_dir), sales_silver_of(spark, tables_dir))


def unknown_product_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current products with the names of delivered products that are unknown."""
    return deliveries.product_suggestions(deliveries_quarantine_of(spark, tables_dir), product_history_of(spark, tables_dir))


def profit_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's change in profit from month to month by volume, price, cost and assortment."""
    return profit.profit_change_drivers(sales_silver_of(spark, tables_dir), cost_history_of(spark, tables_dir))


def quarantine_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that were rejected before spreadsheet uploads corrected the masters and pass now."""
    # each master is looked up several times, so it is built once
    limits = saved(limits_of(spark, tables_dir))
    before = {"products": saved(catalog_of(spark, tables_dir)), "costs": saved(current_costs_of(spark, tables_dir)), "limits": limits}
    products = master.product_history(changes_with_uploads_of(spark, tables_dir, "product_changes", intake.PRODUCT))
    costs = master.supplier_cost_history(changes_with_uploads_of(spark, tables_dir, "supplier_cost_changes", intake.COST))
    after = {"products": saved(master.current_products(products)), "costs": saved(master.current_costs(costs)), "limits": limits}
    only = lambda masters, *names: {name: masters[name] for name in names}
    released = [
        ("sales", "TransactionID", "Quantity", sales.newly_accepted(
            sales_bronze_of(spark, tables_dir), only(before, "products"), only(after, "products"))),
        ("deliveries", "ReceiptID", "QuantityShipped", deliveries.newly_accepted(
            deliveries_bronze_of(spark, tables_dir), only(before, "products", "costs"), only(after, "products", "costs"))),
        ("orders", "OrderID", "RecommendedQuantity", orders.newly_accepted(orders_bronze_of(spark, tables_dir), before, after)),
    ]
    return reduce(DataFrame.unionByName, (rows.select(
        F.lit(feed).alias("feed"), F.col(record).alias("RecordID"), "StoreID", "ProductID",
        F.col(quantity).cast("double").alias("Quantity"), "SourceFileName") for feed, record, quantity, rows in released))


def nightly_close(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Closes every night that isn't closed yet and returns the daily profit as it was known each night.

    All tables are kept below ``root``, where a later call goes on; without it a new folder is taken.
    """
    folder = root or work_folder(spark, "nightly")
    tables = nightly.Tables(**{f: read_table(spark, tables_dir, f) for f in nightly.Tables.__dataclass_fields__})
    nightly.close_nights(spark, tables, folder, parquet_staging(spark, f"{folder}/inventory"))
    return nightly.read_profit(spark, folder)
