from booklake.plans import catalog

LISTING = "path string, directory string, file string, length long, modified timestamp, scan int"


def test_missing_mirror_days_are_missing_for_every_symbol(spark):
    titles = spark.createDataFrame([("2025-02-03", "mirror")], "title string, catalog string")
    listing = spark.createDataFrame([], LISTING)
    assert catalog.missing_mirror(titles, listing, symbol="WDOJ25").count() == catalog.missing_mirror(titles, listing).count() == 1
