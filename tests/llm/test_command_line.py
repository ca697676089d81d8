from pathlib import Path

from tripwise.llm.__main__ import main


def test_job_writes_result_table_and_files(spark, small_dir, output):
    main(["archive_pages", "--data", small_dir, "--output", output])
    n_pages = spark.read.parquet(f"{small_dir}/pages.parquet").count()
    assert spark.read.parquet(f"{output}/results/archive_pages").count() == n_pages
    assert list(Path(output, "files", "archive_pages").glob("*.warc.gz"))
