"""Named jobs. Each takes ``(spark, tables_dir)``, reads the Parquet tables in
``tables_dir`` and returns a DataFrame; the ones that publish a table also
write it under the session's checkpoint folder."""
