"""Test the queries against an input directory. The documents are synthetic."""

import zlib

import pytest

from stallbook.llm import queries
from stallbook.runtime import create_local_dataframe
from tests.llm.support import collect_by_id, documents


@pytest.mark.parametrize(
    "query, folds", [(queries.toxicity_scores, 4), (queries.language_model_scores, 7)]
)
def test_held_out_fold_is_selected_by_id_hash_and_excludes_null_ids(
    spark, tmp_path, query, folds
):
    ids = [*range(20), None]
    documents(spark, ["some words"] * len(ids), ids).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_local_dataframe(spark, [(0, 0)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    actual = {
        doc_id: row.held_out
        for doc_id, row in collect_by_id(query(spark, str(tmp_path))).items()
    }
    assert actual == {
        None: False,
        **{n: zlib.crc32(str(n).encode()) % folds == 2 for n in range(20)},
    }
