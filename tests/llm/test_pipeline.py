"""Test the corpus pipeline end to end on synthetic data, and every query on empty tables."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.functions import inline

import corpus_pipeline
from hazecast.llm import queries
from hazecast.sources import filesystem
from hazecast.sources.workspace import materialize
from tests.llm.support import documents, generate_text, count_rows_by
from tests.support import records, get_snapshot_path, values

PLANS = (
    corpus_pipeline.run,
    queries.near_duplicates,
    queries.packed_pieces,
    queries.source_mix,
    queries.nearest_neighbours,
    queries.exact_duplicates,
    queries.page_texts,
    queries.quality_scores,
    queries.formatted_chats,
    queries.languages,
    queries.pseudonymized_texts,
    queries.near_vectors,
)


def run_and_capture_stages(spark, docs, folder, monkeypatch) -> tuple:
    """Run the pipeline and return a copy of each stage's input, along with the final output.

    Also assert that the intermediate tables have been deleted by the end of the run.
    """
    docs.write.parquet(str(folder / "documents.parquet"))
    stage_inputs, input_files = [], []

    def capture_input(stage):
        def wrapper(spark, docs, folder):
            stage_inputs.append(materialize(docs, "watched"))
            input_files.append(docs.inputFiles()[0])
            return stage(spark, docs, folder)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    sequences = corpus_pipeline.run(spark, str(folder))
    assert [filesystem.exists(spark, path) for path in input_files] == [
        True,
        False,
        False,
        False,
        False,
    ]
    return stage_inputs, sequences


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    valid_rows = [
        dict(text=generate_text(100, i), lang="aa", source="abc"[i % 3])
        for i in range(90)
    ]
    rejected_rows = [
        dict(text=generate_text(100, 0, "oq ith wex ulm fa ju")),
        dict(text=None),
    ]
    duplicates = [
        valid_rows[1],
        valid_rows[2] | dict(doc_id=2),
        valid_rows[3] | dict(text=f"{valid_rows[3]['text']} tako"),
    ]
    docs = documents(spark, [*valid_rows, *rejected_rows, *duplicates])
    stage_inputs, sequences = run_and_capture_stages(spark, docs, tmp_path, monkeypatch)

    assert all(df.columns == docs.columns for df in stage_inputs)
    _, accepted, exact_deduped, near_deduped, mixed = (
        sorted(row["doc_id"] for row in records(df)) for df in stage_inputs
    )
    assert accepted == sorted([*range(90), 92, 2, 94])
    assert exact_deduped == [*range(90), 94] and near_deduped == list(range(90))
    assert count_rows_by(stage_inputs[-1], "source") == {
        ("a",): 60,
        ("b",): 50,
        ("c",): 25,
    }
    first_segments = sequences.select(inline("segments")).where("start = 0")
    assert sorted(row["doc_id"] for row in records(first_segments)) == mixed


def test_each_stage_handles_edge_case_rows(spark):
    duplicate = dict(doc_id=3, text=generate_text(50, 1))
    rows = [
        dict(text=None),
        dict(text=""),
        dict(text=generate_text(100_000, 0), lang="aa"),
        duplicate,
        duplicate,
    ]
    docs = documents(spark, [*rows, dict(doc_id=None, text=generate_text(50, 2))])
    with ThreadPoolExecutor(5) as pool:
        *stage_outputs, sequences = pool.map(
            lambda stage: stage[1](spark, docs, ""), corpus_pipeline.STAGES
        )

    assert all(df.columns == docs.columns for df in stage_outputs)
    accepted, exact_deduped, near_deduped, mixed = (
        values(df, "doc_id", "doc_id") for df in stage_outputs
    )
    assert (accepted, exact_deduped, near_deduped) == (
        [2, 3, 3, None],
        [0, 2, 3, None],
        [0, 1, 2, 3, None],
    )
    assert set(mixed) == {2, 3, None}
    first_segments = sequences.select(inline("segments")).where("start = 0")
    assert values(first_segments, "doc_id", "doc_id") == [0, 1, 2, 3, 3, None]


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name in ("documents", "labels", "embeddings", "pages", "conversations"):
        queries.read(spark, get_snapshot_path("sf0.001"), name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda plan: plan(spark, str(tmp_path)).collect(), PLANS)
        ) == [[]] * len(PLANS)
