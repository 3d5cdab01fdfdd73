"""Test the corpus pipeline stages on synthetic documents with injected defects, edge cases and empty input."""

import shutil

import pytest
from pyspark.sql.functions import lit, raise_error

import corpus_pipeline
from presslake.sources.tables import create_local_dataframe
from tests.helpers import get_physical_plan
from tests.llm.samples import collect_sorted_by_id, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(1000, 14)
PASSAGE = generate_text(1001, 60)
CLEAN_TEXTS = {n: generate_text(n, 150) for n in range(40)}
# Deliberately corrupted texts, as examples of what the classifier should reject.
LOW_QUALITY_TEXTS = {
    n: generate_text(n, 80).replace(" ", "### ") for n in range(40, 60)
}
EDGE_CASE_TEXTS = {
    100: CLEAN_TEXTS[0],
    101: generate_text(101, 4000),
    102: generate_text(101, 4000) + " more",
    103: f"{generate_text(103, 150)}.{PASSAGE}",
    104: f"{PASSAGE},{generate_text(104, 150)}",
    105: f"{generate_text(105, 70)} {QUESTION} {generate_text(106, 70)}",
    107: PASSAGE,
}


def table(spark, texts):
    return create_local_dataframe(
        spark,
        [
            (n, text, "en", f"s{n % 3}", text and len(text) or 0)
            for n, text in texts.items()
        ],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n in CLEAN_TEXTS)) for n in CLEAN_TEXTS | LOW_QUALITY_TEXTS]
    table(spark, CLEAN_TEXTS | LOW_QUALITY_TEXTS | EDGE_CASE_TEXTS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_dataframe(
        spark, [(1, QUESTION)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_defect(spark, corpus_dir, tmp_path):
    stage_changes = [
        dict.fromkeys(LOW_QUALITY_TEXTS),
        {100: None, 102: None},
        {
            103: generate_text(103, 150) + ".",
            104: "," + generate_text(104, 150),
            107: None,
        },
    ]
    docs_df, expected = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        CLEAN_TEXTS | LOW_QUALITY_TEXTS | EDGE_CASE_TEXTS,
    )
    for (name, stage), changes in zip(
        corpus_pipeline.STAGES, [*stage_changes, {105: None}]
    ):
        result_df = stage(spark, docs_df, corpus_dir)
        assert (
            result_df.dtypes == docs_df.dtypes
            and get_physical_plan(result_df).count("ArrowEvalPython") <= 1
        )
        result_df.write.parquet(str(tmp_path / name))
        docs_df, expected = spark.read.parquet(str(tmp_path / name)), {
            n: t for n, t in (expected | changes).items() if t
        }
        assert collect_sorted_by_id(docs_df) == collect_sorted_by_id(
            table(spark, expected)
        )


def test_run_returns_source_mix_of_cleaned_text(spark, corpus_dir):
    expected_texts = CLEAN_TEXTS | {
        101: EDGE_CASE_TEXTS[101],
        103: generate_text(103, 150) + ".",
        104: "," + generate_text(104, 150),
    }
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert all(
        row.text in expected_texts[row.doc_id] and len(row.text.split()) == row.taken
        for row in rows
    )
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(len(text.split()) for text in expected_texts.values()), abs=2
    )


def test_build_resumes_after_failure_and_reruns_only_stale_stages(
    spark, corpus_dir, tmp_path, monkeypatch, capsys
):
    tables_dir = str(shutil.copytree(corpus_dir, tmp_path / "tables"))
    output_dir = str(tmp_path / "root")
    started_stages = []

    def instrument_stage(name, stage):
        def wrapper(*args):
            started_stages.append(name)
            result_df = stage(*args)
            should_fail = started_stages == stage_names[:2]
            return (
                result_df.withColumn("text", raise_error("cut").cast("string"))
                if should_fail
                else result_df
            )

        return name, wrapper

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.build(spark, tables_dir, output_dir)
    stage_outputs = corpus_pipeline.build(spark, tables_dir, output_dir)
    assert started_stages == stage_names[:2] + stage_names[1:]
    assert [
        row.doc_id for row in collect_sorted_by_id(stage_outputs[stage_names[3]].read())
    ] == [*CLEAN_TEXTS, 101, 103, 104]

    started_stages.clear()
    leaked_item_df = create_local_dataframe(
        spark, [(2, CLEAN_TEXTS[7])], "item_id long, text string"
    )
    leaked_item_df.write.parquet(f"{tables_dir}/benchmark.parquet", mode="append")
    for _ in range(2):
        corpus_pipeline.main([output_dir, "--tables", tables_dir])
        assert (
            started_stages == stage_names[3:]
            and f"{stage_names[3]}: {len(CLEAN_TEXTS) + 2} rows"
            in capsys.readouterr().out
        )
    mixed_ids = {
        row.doc_id
        for row in spark.read.parquet(f"{output_dir}/{stage_names[4]}").collect()
    }
    assert mixed_ids and mixed_ids <= {*CLEAN_TEXTS, 101, 103, 104} - {7}


def test_missing_benchmark_fails_build_before_first_stage(spark, corpus_dir, tmp_path):
    tables_dir = shutil.copytree(
        corpus_dir,
        tmp_path / "tables",
        ignore=shutil.ignore_patterns("benchmark.parquet"),
    )
    with pytest.raises(SystemExit, match="benchmark is missing"):
        corpus_pipeline.main([str(tmp_path / "root"), "--tables", str(tables_dir)])
    assert not (tmp_path / "root").exists()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_column_name_collisions_and_empty_input(
    spark, corpus_dir, name, stage
):
    rows = [
        (None,) * 5,
        (1, None, None, None, None),
        (2, "", "", "", 0),
        (3, "twice", "en", "s", 5),
        (3, "twice", "en", "s", 5),
    ]
    colliding_columns = {
        column: lit("mine")
        for column in ("score", "kept", "overlap", "fingerprint", "taken")
    }
    docs_df = create_local_dataframe(
        spark,
        [*rows, (4, generate_text(4, 40_000), None, None, None)],
        DOCUMENTS_SCHEMA,
    ).withColumns(colliding_columns)
    retained_ids = {row.doc_id for row in stage(spark, docs_df, corpus_dir).collect()}
    expected = {
        "quality_classifier": retained_ids | {4},
        "simhash_near_dedup": {None, 1, 3, 4},
        "source_mixing": {3, 4},
    }
    assert retained_ids == expected.get(name, {None, 1, 2, 3, 4})
    assert (
        stage(
            spark, create_local_dataframe(spark, [], DOCUMENTS_SCHEMA), corpus_dir
        ).collect()
        == []
    )
