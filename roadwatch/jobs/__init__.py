"""Named jobs. Each takes ``(spark, tables_dir)``, reads the input tables it needs from
``tables_dir`` (``<name>.parquet`` per table) and returns a DataFrame. Jobs that store
results write them into a fresh folder under the session's shared checkpoint folder
and return what they wrote, read back."""
