import pytest

import corpus_pipeline
from runtally.frames import create_local_dataframe
from tests.llm.support import replace_words, generate_text, with_clashing_columns
from tests.support import sorted_rows

DOCUMENTS_SCHEMA = "text string, doc_id bigint, lang string, n_chars bigint"
BENCHMARK_ITEM = generate_text(500, 20)


@pytest.fixture
def source(spark, tmp_path):
    def write_source_tables(rows):
        docs = create_local_dataframe(
            spark,
            [(text, doc_id, None, len(text or "")) for doc_id, text in rows],
            DOCUMENTS_SCHEMA,
        )
        tables = {
            "documents": with_clashing_columns(docs),
            "labels": spark.range(80).selectExpr(
                "id AS doc_id", "INT(id % 4 = 0) AS toxic"
            ),
            "benchmark": create_local_dataframe(
                spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_source_tables


def test_each_stage_removes_expected_documents(spark, source, tmp_path):
    # "zorblat" is a synthetic toxic term.
    texts = {n: generate_text(n, 30) + " zorblat" * (n % 4 == 0) for n in range(100)}
    long_text = generate_text(200, 150)
    texts |= {
        100: texts[1],
        101: f"{texts[2]}\n{generate_text(101, 9)}",
        102: long_text,
    }
    # Give this near-duplicate different line breaks so that line deduplication does not remove it.
    texts[103] = "\n".join(
        " ".join(replace_words(long_text, {70}).split()[start : start + 50])
        for start in (0, 50, 100)
    )
    texts |= {
        104: f"{generate_text(104, 20)} {replace_words(BENCHMARK_ITEM, {9})}",
        105: None,
        106: "",
        107: "é " * 50_000,
    }
    manifest = corpus_pipeline.run(
        spark, source([*texts.items(), (3, texts[3])]), str(tmp_path / "output")
    )

    expected_dtypes = spark.read.parquet(str(tmp_path / "documents.parquet")).dtypes
    removed_ids_by_stage = {
        "toxicity": set(range(0, 100, 4)),
        "line_dedup": {100},
        "near_dedup": {103, 106},
        "decontamination": {104},
    }
    remaining_ids = set(texts)
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(tmp_path / "output" / name))
        remaining_ids -= removed_ids_by_stage[name]
        assert stage_df.dtypes == expected_dtypes
        assert {
            doc_id for doc_id, in sorted_rows(stage_df.select("doc_id"))
        } == remaining_ids
    unique_line = generate_text(101, 9)
    assert sorted_rows(stage_df.filter("doc_id = 101").select("text", "n_chars")) == [
        (unique_line, len(unique_line))
    ]
    assert sorted(
        row.doc_id for row in manifest.filter("piece = 0").collect()
    ) == sorted(remaining_ids)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("toxicity", [None, None, 100, 101, 102, 103, 103, 104, 105, 105]),
        ("line_dedup", [None, 100, 101, 102, 103, 105, 106]),
        ("near_dedup", [None, None, 100, 102, 103, 103, 105, 105, 106, 106]),
        ("decontamination", [100, 101, 102, 103, 103, 104, 106, 106]),
        ("packing", [None, None, 100, 101, 102, 103, 103, 104, 105, 105, 106, 106]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, source, name, kept):
    # "zorblat" is a synthetic toxic term.
    rows = [(n, generate_text(n, 30) + " zorblat" * (n % 4 == 0)) for n in range(80)]
    rows += [
        (None, generate_text(99, 20)),
        (None, BENCHMARK_ITEM),
        (100, None),
        (101, ""),
        (102, "é " * 100_000),
    ]
    rows += [
        (103, generate_text(103, 20)),
        (105, BENCHMARK_ITEM),
        (106, f"{generate_text(106, 20)} zorblat"),
    ] * 2
    source_dir = source([*rows, (104, generate_text(103, 20))])
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, source_dir)
    if name == "packing":
        result = result.filter("piece = 0")
    else:
        assert result.dtypes == docs.dtypes and set(sorted_rows(result)) <= set(
            sorted_rows(docs)
        )
    assert sorted_rows(
        result.filter("doc_id IS NULL OR doc_id >= 100").select("doc_id")
    ) == list(zip(kept))


def test_empty_input_returns_empty_manifest(spark, source):
    assert corpus_pipeline.run(spark, source([])).isEmpty()
