from pyspark.sql import functions as F

from postgrain.functions.ids import valid_id
from postgrain.operators.collection import archive_ids
from postgrain.plans import csv_import
from postgrain.sources.csv_archive import decode_cells
from postgrain.sources.sinks import read_current, write_csv_table


def test_import_adds_only_new_posts_and_only_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    cells, raw = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("post_cells", "posts_raw"))
    write_csv_table(cells.repartition(3), f"{scratch}/csv")
    added = csv_import.import_csv_archive(spark, f"{scratch}/csv", f"{root}/posts_raw.parquet", f"{scratch}/out")
    assert csv_import.import_csv_archive(spark, f"{scratch}/csv", f"{root}/posts_raw.parquet", f"{scratch}/out") == 0
    rows = csv_import.imported_rows(spark, f"{scratch}/out")
    typed = decode_cells(cells).withColumn("id", valid_id("id"))
    good = F.col("id").isNotNull() & F.col("entities").isNotNull()
    want = typed.where(good).join(archive_ids(raw), "id", "left_anti").select(rows.columns)
    assert added == rows.count() == want.count() > 0
    assert rows.exceptAll(want).count() == 0  # texts with quotes, commas and line breaks included
    assert read_current(spark, f"{scratch}/out/rejected").count() == typed.where(~good).count() > 0
    per = csv_import.imported_posts(rows)
    assert per.agg(F.sum("n_rows")).first()[0] == added and per.count() == want.select("id").distinct().count()
