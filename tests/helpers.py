import datetime as dt

PRODUCT_COLUMNS = ("ProductID string, ProductName string, CategoryID string, DepartmentID string, "
                   "Description string, UnitOfMeasure string, __START_AT date")


def products(spark, ids):
    return spark.createDataFrame(
        [(p, f"name {p}", "C1", "D1", "desc", "EA", dt.date(2024, 1, 1)) for p in ids], PRODUCT_COLUMNS)


def costs(spark, rows):
    return spark.createDataFrame(rows, "ProductID string, SupplierID string, SupplierPrice double")


ARRIVED = dt.datetime(2025, 1, 2, 6, 0, 0)
