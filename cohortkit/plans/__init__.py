"""Named jobs ``(spark, data_dir) -> DataFrame`` composing the operators."""
