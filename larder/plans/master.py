"""Master data: product, selling-price and supplier-cost version history.

Each dimension is built from a staged change log (rows from uploaded
spreadsheets plus the intake columns ``source_file``, ``sheet_name``,
``load_date`` and ``ingested_at``) with :func:`larder.operators.scd2.scd2_history`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import delete_flag
from larder.operators.scd2 import END, START, current_versions, known_versions, scd2_history, versions_as_of

# Tie rule for two staged rows of the same key and sequence value.
INTAKE_TIE_BREAKERS = ["ingested_at", "source_file", "sheet_name"]

PRODUCT_PAYLOAD = ["ProductName", "CategoryID", "DepartmentID", "Description", "UnitOfMeasure"]
PRICE_PAYLOAD = ["SellingPrice", "IsActive"]
COST_PAYLOAD = ["SupplierID", "SupplierPrice"]


def product_updates(staged: DataFrame) -> DataFrame:
    """Staged product rows with ``DeleteFlag`` as a boolean (only 'true', any case, deletes)."""
    return staged.withColumn("DeleteFlag", delete_flag("DeleteFlag", "true"))


def price_updates(staged: DataFrame) -> DataFrame:
    """Staged price rows with ``DeleteFlag`` derived from ``IsActive`` ('false' in any case retires)."""
    return staged.withColumn("DeleteFlag", delete_flag("IsActive", "false"))


def cost_updates(staged: DataFrame) -> DataFrame:
    """Staged cost rows with ``DeleteFlag`` derived from ``IsActive`` ('false' in any case retires)."""
    return staged.withColumn("DeleteFlag", delete_flag("IsActive", "false"))


def product_history(staged: DataFrame) -> DataFrame:
    """Type-2 product history keyed by ``ProductID``, sequenced by ``StartDate``."""
    return scd2_history(
        staged,
        keys=["ProductID"],
        sequence_by="StartDate",
        is_delete=delete_flag("DeleteFlag", "true"),
        payload=PRODUCT_PAYLOAD,
        tie_breakers=INTAKE_TIE_BREAKERS,
    )


def selling_price_history(staged: DataFrame) -> DataFrame:
    """Type-2 selling-price history per (ProductID, StoreID), sequenced by ``UpdatedOn``.

    ``IsActive`` = 'false' in any case retires the price; ``IsActive`` is kept
    in the payload as given.
    """
    return scd2_history(
        staged,
        keys=["ProductID", "StoreID"],
        sequence_by="UpdatedOn",
        is_delete=delete_flag("IsActive", "false"),
        payload=PRICE_PAYLOAD,
        tie_breakers=INTAKE_TIE_BREAKERS,
    )


def supplier_cost_history(staged: DataFrame, keys: tuple[str, ...] = ("ProductID",)) -> DataFrame:
    """Type-2 supplier-cost history, keyed by product alone by default.

    With the product as the only key a product has at most one current
    supplier: a change of supplier retires the previous one.  ``keys`` can be
    widened to ``("ProductID", "SupplierID")`` to keep suppliers side by side.
    """
    payload = [c for c in COST_PAYLOAD if c not in keys]
    return scd2_history(
        staged,
        keys=list(keys),
        sequence_by="UpdatedOn",
        is_delete=delete_flag("IsActive", "false"),
        payload=payload,
        tie_breakers=INTAKE_TIE_BREAKERS,
    ).select("ProductID", "SupplierID", "SupplierPrice", START, END)


def current_products(history: DataFrame) -> DataFrame:
    """The open product versions: the lookup every feed validates against."""
    return current_versions(history).select("ProductID", *PRODUCT_PAYLOAD, START)


def current_costs(history: DataFrame) -> DataFrame:
    """The open supplier-cost version of each product."""
    return current_versions(history).select("ProductID", "SupplierID", "SupplierPrice")


def known_products(staged: DataFrame) -> DataFrame:
    """The current products as they were known on each day, for judging rows by the masters of their night."""
    return known_versions(staged, ["ProductID"], "StartDate", delete_flag("DeleteFlag", "true"), PRODUCT_PAYLOAD, INTAKE_TIE_BREAKERS)


def known_costs(staged: DataFrame) -> DataFrame:
    """The current supplier costs as they were known on each day."""
    return known_versions(staged, ["ProductID"], "UpdatedOn", delete_flag("IsActive", "false"), COST_PAYLOAD, INTAKE_TIE_BREAKERS)


def products_as_of(history: DataFrame, day: Column) -> DataFrame:
    """Each product's version valid on ``day``; deleted or unlisted products are absent."""
    return versions_as_of(history, day).select("ProductID", *PRODUCT_PAYLOAD, START, END)


def _with_previous(history: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """Versions that follow another without a gap, with some columns of that one under new names.

    The earlier version ends where the later one starts, so both meet in an
    equi-join, and a key with many versions is spread over many tasks.
    """
    before = history.select(*keys, F.col(END).alias(START), *(F.col(c).alias(new) for c, new in columns.items()))
    return history.join(before, [*keys, START])


def supplier_switches(cost_history: DataFrame) -> DataFrame:
    """Every change of supplier between back-to-back cost versions of a product.

    A version counts as a switch when the version just before it ends exactly
    where it starts (no gap from a retirement) and names another supplier
    (NULL-safe).
    """
    both = _with_previous(cost_history, ["ProductID"], {"SupplierID": "old_supplier", "SupplierPrice": "old_price"})
    return both.where(~F.col("old_supplier").eqNullSafe(F.col("SupplierID"))).select(
        "ProductID", F.col(START).alias("switched_at"), "old_supplier", F.col("SupplierID").alias("new_supplier"),
        "old_price", F.col("SupplierPrice").alias("new_price"))


def price_changes(price_history: DataFrame) -> DataFrame:
    """(ProductID, StoreID, changed_at, old_price, new_price) where a selling price follows another one without a gap."""
    both = _with_previous(price_history, ["ProductID", "StoreID"], {"SellingPrice": "old_price"})
    return both.where(F.col("old_price") != F.col("SellingPrice")).select(
        "ProductID", "StoreID", F.col(START).alias("changed_at"), "old_price", F.col("SellingPrice").alias("new_price"))


def _turns(history: DataFrame, keys: list[str], values: list[str], name: str, start: Column | None = None,
           end: Column | None = None) -> DataFrame:
    """(keys, at, name) for every start and end of a version: the values from then on, with ``known`` false after an end."""
    moments = ((F.col(START) if start is None else start, True), (F.col(END) if end is None else end, False))
    turn = F.explode(F.array(*(F.struct(at.alias("at"), F.lit(known).alias("known")) for at, known in moments)))
    known = F.col("_turn.known")
    return history.withColumn("_turn", turn).where("_turn.at is not null").select(
        *keys, F.col("_turn.at").alias("at"),
        F.struct(known.alias("known"), *(F.when(known, F.col(v)).alias(v) for v in values)).alias(name))


def price_cost_timeline(product_history: DataFrame, price_history: DataFrame, cost_history: DataFrame) -> DataFrame:
    """One timeline per product and store of selling price, supplier cost and product attributes, with the margin.

    It covers the time in which the pair has a selling price.  Cost and
    attributes are NULL where the product has none; product dates count from
    midnight UTC.  The turning points of the three histories are laid in one
    order and each carries the latest values on, so no version meets another
    in a range join.
    """
    pair = ["ProductID", "StoreID"]
    midnight = lambda c: F.timestamp_seconds(F.unix_date(c).cast("long") * 86400)
    cost_columns, product_columns = ["SupplierID", "SupplierPrice"], ["ProductName", "CategoryID", "DepartmentID"]
    of_products = _turns(cost_history, ["ProductID"], cost_columns, "cost").unionByName(
        _turns(product_history, ["ProductID"], product_columns, "product", midnight(START), midnight(END)), allowMissingColumns=True)
    turns = _turns(price_history, pair, ["SellingPrice"], "price").unionByName(
        of_products.join(price_history.select(*pair).distinct(), "ProductID"), allowMissingColumns=True)
    # where one version ends as the next starts, the start counts
    parts = ["price", "cost", "product"]
    moments = turns.groupBy(*pair, "at").agg(*(F.max(p).alias(p) for p in parts))
    so_far = Window.partitionBy(*pair).orderBy("at")
    states = moments.select(*pair, "at", *(F.last(p, ignorenulls=True).over(so_far).alias(p) for p in parts)).select(
        *pair, "at", F.coalesce("price.known", F.lit(False)).alias("priced"), "price.SellingPrice",
        *(f"cost.{c}" for c in cost_columns), *(f"product.{c}" for c in product_columns))
    values = ["SellingPrice", *cost_columns, *product_columns]
    timeline = scd2_history(states, pair, "at", ~F.col("priced"), values, tie_breakers=[])
    return timeline.select(*pair, F.col(START).alias("valid_from"), F.col(END).alias("valid_to"), *values,
                           (F.col("SellingPrice") - F.col("SupplierPrice")).alias("margin"))
