"""Small invented tables (all names, places and banks are made up for the tests)."""

DIRECTORY_ROWS = [
    (1, "Alpha Fuels", "Delhi", "Delhi", "River Bank"),
    (2, "Beta Fuels", "New Delhi", "Delhi", "East River Bank"),
    (3, "Gamma Fuels", "Pune", "Maharashtra", "East River Bank"),
    (4, "Delta Fuels", "PUNE", "Maharashtra", "Hill Bank"),
    (5, "Epsilon Fuels", "Aurangabad", "Maharashtra", "Hill Bank"),
    (6, "Zeta Fuels", "Aurangabad", "Bihar", "East River Bank"),
    (7, "Eta Fuels", "Kaimur (Bhabua", "Bihar", None),
    (8, "Theta Fuels", "Agra", "Uttar Pradesh", "River Bank"),
    (9, "Iota Fuels", "Indore", "Madhya Pradesh", "Hill Bank"),
    (10, "Kappa Fuels", None, None, "Hill Bank"),
]
DIRECTORY_SCHEMA = "row_id long, name string, district string, state string, bank string"


def directory(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame(DIRECTORY_ROWS, DIRECTORY_SCHEMA)
    return df.withColumn("location", F.lit(None).cast("string")).withColumn(
        "address", F.lit(None).cast("string"))
