"""Rating models of many archive files at a time, on made-up reviews."""

from ratewise.operators import model, training
from ratewise.sources import storage

NOW = 1775001600
WORDS = ["love", "broke", "fine", "great", "poor", "lamp", "cable", "again", "never", "cheap", "solid"]
SCHEMA = "title string, rating float, content string, category string, asin string, price float, crawled_timestamp long, file_path string"


def reviews(spark, n_files, n=60):
    rows = [
        (f"t{i}", float((i * i + f) % 5 + 1), " ".join(WORDS[(i * k + f + i // 7) % len(WORDS)] for k in range(1, 5)), "c", "BX", None, i, f"/a/reviews.{NOW + f}.avro")
        for f in range(n_files)
        for i in range(n)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_more_files_need_no_more_jobs(spark):
    def jobs(n_files):
        spark.sparkContext.setJobGroup(group := f"cycles of {n_files} files", "")
        registry = training.train_each_file(spark, reviews(spark, n_files, 20), storage.work_dir(spark, "cycles"), NOW)
        assert registry.count() == n_files
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    try:
        few, many = jobs(2), jobs(8)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < many <= few + 5
