"""Named queries over a directory of tables.

Each public function in these modules takes `(spark, data_dir)` and returns a DataFrame. Those
that write tables also accept an `output` directory, which defaults to temporary storage that
lasts for the application's lifetime. The `*_sql` modules define equivalent queries in portable
SQL, which the tests run on DuckDB.
"""
