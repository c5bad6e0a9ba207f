"""Test the pipeline stages on injected test cases and the jobs on the sample tables."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gaugeflow.llm import jobs
from gaugeflow.sources import workspace
from gaugeflow.sources.files import SharedPath
from gaugeflow.sources.workspace import materialize, create_literal_df

# Fake credential used only for testing.
SECRET = "4be19c07d2a85f36b0e7"


@pytest.fixture(scope="module")
def stages(spark, sample_dir):
    """Run each stage on the sample documents plus a duplicate, a near-duplicate, spam and a secret."""
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    high_quality_ids = {label["doc_id"] for label in labels if label["quality"]}
    longest_first = sorted(rows, key=lambda row: -row["n_chars"])
    first_doc, second_doc, *_ = (
        row for row in longest_first if row["doc_id"] in high_quality_ids
    )
    injected_texts = {
        9001: first_doc["text"],
        9002: f"{first_doc['text']} the",
        9003: " ".join(["buy"] * 40 + ["now"] * 40),
        9004: f"{second_doc['text'][500:2000]} password={SECRET} and so on.",
    }
    for doc_id, text in injected_texts.items():
        rows.append(first_doc | {"doc_id": doc_id, "text": text, "n_chars": len(text)})
    stage_dfs = [create_literal_df(spark, rows, jobs.TABLES["documents"])]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return high_quality_ids, [df.collect() for df in stage_dfs]


def test_each_stage_transforms_previous_stage_output(stages):
    high_quality_ids, (input_rows, filtered, deduplicated, redacted, mixed, packed) = (
        stages
    )
    filtered_ids, deduplicated_ids = (
        {row.doc_id for row in rows} for rows in (filtered, deduplicated)
    )
    assert set(deduplicated) <= set(filtered) <= set(input_rows)
    assert 9003 not in filtered_ids and filtered_ids >= high_quality_ids | {
        9001,
        9002,
        9004,
    }
    assert not {9001, 9002} & deduplicated_ids and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)

    assert {row.doc_id for row in redacted} == deduplicated_ids
    assert any("password=<REDACTED> and so on." in row.text for row in redacted)
    assert not any(SECRET in row.text for row in redacted)
    assert len(set(redacted) & set(deduplicated)) > 0.9 * len(deduplicated)

    copies = Counter(row.doc_id for row in mixed)
    assert set(mixed) < set(redacted) and 1 < max(copies.values()) <= 3
    assert Counter(piece.doc_id for piece in packed if piece.start == 0) == copies
    assert all(zlib.crc32(piece.ids) == piece.ids_crc32 for piece in packed)


@pytest.mark.parametrize("texts", [[], [None, "", "", " "]])
def test_pipeline_handles_empty_input_and_blank_documents(
    spark, tmp_path, monkeypatch, texts
):
    docs_df = create_literal_df(
        spark, [{"text": text} for text in texts], jobs.TABLES["documents"]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    pq.write_table(
        pa.table({"doc_id": pa.array([], pa.int64())}), tmp_path / "labels.parquet"
    )
    shared_dir = SharedPath(spark, f"{tmp_path}/shared")
    monkeypatch.setattr(workspace, "shared_folder", lambda _: shared_dir)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(shared_dir.names()) == 1


def test_quality_model_predicts_held_out_labels(spark, larger_dir):
    labels_df = jobs.read_corpus_table(spark, larger_dir, "labels")
    rows = jobs.quality_scores(spark, larger_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )


def test_class_model_beats_unigrams_on_held_out_documents(spark, sample_dir):
    held_out_df = jobs.language_model_scores(spark, sample_dir).filter("held_out")
    assert held_out_df.agg(F.sum("score") > F.sum("base_score")).first()[0]
