"""Writing jobs that are run again with the same folder build on what lies there."""

from pyspark.sql import functions as F

from roadwatch.jobs import pipelines
from roadwatch.sources import store
from tests.conftest import data_dir


def test_imports_add_only_new_files_and_exports_replace(spark, scratch_dir):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/seed_lines.parquet")
    root, tables = f"{scratch_dir}/root", [f"{scratch_dir}/{n}" for n in ("some", "all")]
    lines.write.parquet(f"{tables[0]}/seed_lines.parquet")
    later = lines.limit(50).withColumn("file_name", F.lit("later.csv"))
    lines.unionByName(later).write.parquet(f"{tables[1]}/seed_lines.parquet")
    first = pipelines.import_seed_files(spark, tables[0], root=root).count()
    assert first and pipelines.import_seed_files(spark, tables[0], root=root).count() == 0
    added = pipelines.import_seed_files(spark, tables[1], root=root)
    assert {r[0] for r in added.select("file_name").distinct().collect()} == {"later.csv"}
    assert store.read_store(spark, f"{root}/store").count() == first + added.count()

    exported = [pipelines.export_store_csv(spark, data_dir("sf0.001"), root=root).count() for _ in range(2)]
    assert exported[0] == exported[1] > 0
