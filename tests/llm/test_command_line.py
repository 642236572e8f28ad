"""Test that the CLI writes query results. The URL is synthetic."""

from stallbook.llm.__main__ import main
from stallbook.runtime import create_local_dataframe


def test_writes_query_result_as_parquet(spark, tmp_path):
    create_local_dataframe(
        spark, [(1, "x://a.com/de/b")], "page_id long, url string"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    main(
        ["url_verdicts", "--input", str(tmp_path), "--output", f"{tmp_path}/out"], spark
    )
    assert spark.read.parquet(f"{tmp_path}/out").collect() == [
        (1, "a.com", "/de/b", "com/de/", "block")
    ]
