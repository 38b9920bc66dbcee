"""Tests for the corpus pipeline: per-stage brute-force checks and end-to-end edge cases."""

from pyspark.sql import functions as F

import corpus_pipeline
from shoptally.llm.frames import read_table, save
from tests.llm import models
from tests.llm.corpus import make_document_rows, generate_prose

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def texts(docs):
    return dict(docs.select("doc_id", "text").collect())


def create_data_dir(table, data_dir, rows):
    table(rows, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table([], "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table([(None, None)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return data_dir


def test_each_stage_matches_reference_on_its_input(spark, sample_dir, sample_rows):
    stage_dfs = [read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(save(stage(spark, stage_dfs[-1], sample_dir)))
    *pre_mix_dfs, mix = stage_dfs
    assert all(df.dtypes == stage_dfs[0].dtypes for df in pre_mix_dfs)
    raw, quality_filtered, line_deduped, near_deduped, decontaminated = map(
        texts, pre_mix_dfs
    )

    for doc_id, quality_label in sample_rows("labels", "doc_id", "quality"):
        assert (doc_id in quality_filtered) == (
            quality_label == 1 and not models.compute_rule_counts(raw[doc_id])[-1]
        )
    assert line_deduped == {
        row[0]: row[-1]
        for row in models.remove_shared_lines(list(quality_filtered.items()))
    }
    assert set(near_deduped) == {
        r[0] for r in models.near_duplicates(list(line_deduped.items()), 5) if r[-1]
    }
    hits = models.compute_contamination(
        list(near_deduped.items()), sample_rows("benchmark", "item_id", "text")
    )
    assert set(decontaminated) == {doc_id for doc_id, _, n_hit, _ in hits if not n_hit}
    assert len(decontaminated) < len(near_deduped) < len(quality_filtered) < len(raw)

    sampled_words = sum(len(models.words(row.text)) for row in mix.collect())
    available_words = sum(len(models.words(text)) for text in decontaminated.values())
    assert (
        abs(sampled_words - 1.5 * available_words)
        <= mix.select("source").distinct().count() / 2
    )
    assert mix.filter(F.col("n_chars") != F.length("text")).count() == 0


def test_handles_edge_case_rows(spark, table, out):
    rows = [(doc_id, text, None) for doc_id, text in make_document_rows([])]
    rows += [
        (None, generate_prose(60, 2), "a"),
        (5, generate_prose(60, 3), "a"),
        (5, generate_prose(60, 3), "a"),
    ]
    mix = corpus_pipeline.run(spark, create_data_dir(table, out, rows))
    assert {row.doc_id for row in mix.collect()} == {
        None,
        5,
        make_document_rows([])[-1][0],
    }


def test_empty_input(spark, table, out):
    assert corpus_pipeline.run(spark, create_data_dir(table, out, [])).count() == 0
