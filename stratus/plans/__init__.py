"""The queries, each a function (spark, data_dir) -> DataFrame, with reference SQL beside them."""
