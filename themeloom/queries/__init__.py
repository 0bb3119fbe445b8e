"""Predefined queries over a book library, each a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables defined in `themeloom.sources.tables`. Where a result can be expressed in
plain SQL, a DuckDB reference query accompanies the function as its specification, and the tests compare the two.
Queries that write data use the application's scratch folder; to persist the output, call the corresponding job
in `themeloom.plans` with your own output path.
"""
